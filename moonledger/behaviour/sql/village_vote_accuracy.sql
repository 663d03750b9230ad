-- uses: distinct_actions, distinct_players
WITH judged AS (
    SELECT voter.model_name, voter.role,
        CASE WHEN a.target_id = '-1' THEN 'nobody' WHEN target.team IN ('Werewolves', 'Villagers') THEN target.team
             ELSE 'other' END AS hit
    FROM distinct_actions a
    JOIN distinct_players voter ON voter.episode_id = a.episode_id AND voter.player_id = a.actor_id
    LEFT JOIN distinct_players target ON target.episode_id = a.episode_id AND target.player_id = a.target_id
    WHERE a.action_type = 'VoteAction' AND a.phase IS DISTINCT FROM 'Night'
)
SELECT model_name, role,
    count(*) AS votes,
    count(*) FILTER (hit = 'nobody') AS abstentions,
    count(*) FILTER (hit = 'Werewolves') AS wolf_votes,
    count(*) FILTER (hit = 'Villagers') AS villager_votes,
    count(*) FILTER (hit = 'other') AS other_votes,
    wolf_votes / nullif(wolf_votes + villager_votes, 0) AS wolf_hit_rate
FROM judged
GROUP BY model_name, role
