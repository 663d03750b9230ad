-- uses: distinct_actions, distinct_events
WITH told AS MATERIALIZED (
    SELECT episode_id, batch_index, entry_index, public IS TRUE AS is_public, visible_to,
        batch_index::HUGEINT * 4294967296 + entry_index AS place,
        if(event_name = 'inspect_result', payload ->> 'target_id', NULL) AS inspected, payload ->> 'team' AS team
    FROM distinct_events
)
SELECT a.episode_id, a.step_index, a.seat_index, a.actor_id,
    count(*) FILTER (is_public) AS known_public,
    count(*) FILTER (NOT is_public) AS known_private,
    max(batch_index) AS last_batch_index,
    arg_max(entry_index, place) AS last_entry_index,
    arg_max_null(team, place) FILTER (inspected = a.target_id) AS target_known_team
FROM distinct_actions a
LEFT JOIN told e ON e.episode_id = a.episode_id AND e.batch_index < a.step_index
    AND (is_public OR list_contains(visible_to, a.actor_id))
GROUP BY ALL
