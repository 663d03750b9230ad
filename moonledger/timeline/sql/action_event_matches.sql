-- uses: distinct_actions, action_event_candidates
WITH chosen AS (
    SELECT DISTINCT ON (episode_id, step_index, seat_index) * EXCLUDE (action_type)
    FROM action_event_candidates
    ORDER BY data_type IS DISTINCT FROM 'dict', entry_index
)
SELECT episode_id, step_index, seat_index, actor_id, action_type, batch_index, entry_index, created_at, detailed_phase,
    if(entry_index IS NULL, 'No matching action event', 'Matched action event') AS timestamp_status
FROM distinct_actions LEFT JOIN chosen USING (episode_id, step_index, seat_index)
