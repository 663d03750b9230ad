-- uses: distinct_events, game_outcomes, turn_order_intervals
WITH detailed AS (
    SELECT o.*, e.detailed_phase, e.created_at,
        if(o.phase = 'Night', 'wolf_vote', 'village_vote') AS action_category,
        format('{}:{}:{}:{}', episode_id, batch_index, entry_index, marker_kind) AS suffix
    FROM game_outcomes o JOIN distinct_events e USING (episode_id, batch_index, entry_index)
)
SELECT episode_id, 'event:' || suffix AS marker_id, marker_kind, 'result:' || suffix AS group_id,
    ifnull(nullif(target_id, '-1'), '__game__') AS display_player_id,
    target_id, event_name AS action_type, action_category,
    MAP {'vote_result': 'Elected target', 'save': 'Saved', 'elimination': 'Eliminated'}[marker_kind] AS action_label,
    false AS is_vote, day, phase, detailed_phase, batch_index AS step_index, batch_index, entry_index, created_at,
    outcome_type, description AS outcome_description,
    ifnull((
        SELECT 'Outcome for vote order ' || array_to_string(max([t.batch_index, t.entry_index]), ':')
        FROM turn_order_intervals t
        WHERE t.episode_id = d.episode_id AND t.order_category = d.action_category
            AND t.day IS NOT DISTINCT FROM d.day AND t.phase IS NOT DISTINCT FROM d.phase
            AND [t.batch_index, t.entry_index] < [d.batch_index, d.entry_index]
    ), 'Outcome event; no matching vote order') AS grouping_status,
    'Recorded outcome event' AS timestamp_status
FROM detailed d
