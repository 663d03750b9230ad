-- uses: actions_with_model, game_outcomes
WITH moves AS (
    SELECT *, ifnull(target_id, '-1') <> '-1' AS attempted,
        CASE action_type WHEN 'HealAction' THEN 'heal' WHEN 'InspectAction' THEN 'inspect' ELSE 'attack' END
            AS night_move
    FROM actions_with_model
    WHERE action_type IN ('HealAction', 'InspectAction', 'EliminateProposalAction')
        OR (action_type = 'VoteAction' AND phase = 'Night')
), judged AS (
    SELECT *,
        if(night_move = 'inspect',
           EXISTS (FROM game_players p
                   WHERE p.episode_id = m.episode_id AND p.player_id = m.target_id AND p.team = 'Werewolves'),
           EXISTS (FROM game_outcomes o
                   WHERE o.episode_id = m.episode_id AND o.day = m.day AND o.target_id = m.target_id
                       AND o.phase = 'Night' AND o.marker_kind = if(night_move = 'heal', 'save', 'elimination'))
        ) AS succeeded
    FROM moves m
)
SELECT model_name, night_move,
    count(*) FILTER (attempted) AS attempts,
    count(*) FILTER (NOT attempted) AS passes,
    count(*) FILTER (attempted AND succeeded) AS successes,
    successes / nullif(attempts, 0) AS success_rate
FROM judged
GROUP BY model_name, night_move
