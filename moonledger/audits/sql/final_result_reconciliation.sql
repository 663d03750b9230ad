-- uses: distinct_players, distinct_events, game_outcomes
WITH looked_up AS (
    SELECT *,
        (SELECT e.payload FROM distinct_events e
         WHERE e.episode_id = p.episode_id AND e.event_name = 'game_start' AND (e.payload ->> 'player_id') = p.player_id
         ORDER BY e.batch_index, e.entry_index LIMIT 1) AS card,
        (SELECT e.payload -> 'winner_ids' FROM distinct_events e
         WHERE e.episode_id = p.episode_id AND e.event_name = 'game_end'
         ORDER BY e.batch_index DESC, e.entry_index DESC LIMIT 1) AS winners,
        (SELECT count(*) FROM game_outcomes o
         WHERE o.episode_id = p.episode_id AND o.marker_kind = 'elimination' AND o.target_id = p.player_id)
            AS eliminations
    FROM distinct_players p
)
SELECT episode_id, player_id,
    if(card IS NULL, NULL, role IS NOT DISTINCT FROM (card ->> 'role') AND team IS NOT DISTINCT FROM (card ->> 'team'))
        AS role_agrees,
    if(json_type(winners) = 'ARRAY', is_winner = list_contains(winners ->> '$[*]', player_id), NULL) AS winner_agrees,
    eliminations,
    CASE is_alive_final WHEN true THEN eliminations = 0 WHEN false THEN eliminations = 1 END AS survival_agrees
FROM looked_up
