-- uses: distinct_actions, action_event_matches, action_rounds
SELECT episode_id,
    format('action:{}:{}:{}', episode_id, step_index, seat_index) AS marker_id,
    'action' AS marker_kind,
    format('group:{}:{}:{}:{}:{}:{}', episode_id, ifnull(day::VARCHAR, '?'), ifnull(phase, '?'), action_category,
           session_key, ifnull(action_round::VARCHAR, 'step-' || step_index)) AS group_id,
    actor_id AS display_player_id, actor_id, target_id, action_type, action_category,
    ifnull(MAP {'discussion': 'Discussion', 'village_vote': 'Village vote', 'wolf_vote': 'Wolf vote',
                'heal': 'Heal', 'inspect': 'Inspect'}[action_category], action_type) AS action_label,
    action_category IN ('village_vote', 'wolf_vote') AS is_vote,
    day, phase, detailed_phase, action_round, step_index, batch_index, entry_index, created_at,
    if(action_round IS NULL, 'No protocol order; individual step', 'Recorded order; round inferred from order wrap')
        AS grouping_status,
    timestamp_status
FROM distinct_actions
JOIN action_event_matches USING (episode_id, step_index, seat_index, actor_id, action_type)
JOIN action_rounds USING (episode_id, step_index, seat_index)
