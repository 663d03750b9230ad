-- uses: distinct_events, distinct_players
SELECT e.episode_id,
    row_number() OVER (PARTITION BY e.episode_id ORDER BY batch_index, entry_index) AS line_number,
    batch_index, entry_index, day, created_at, payload ->> 'actor_id' AS speaker_id, model_name, role,
    payload ->> 'message' AS message,
    if(json_type(payload, '$.mentioned_player_ids') = 'ARRAY', payload ->> '$.mentioned_player_ids[*]', NULL)
        AS mentioned_player_ids
FROM distinct_events e
LEFT JOIN distinct_players p ON p.episode_id = e.episode_id AND p.player_id = (payload ->> 'actor_id')
WHERE event_name = 'discussion' AND data_type = 'ChatDataEntry' AND public
