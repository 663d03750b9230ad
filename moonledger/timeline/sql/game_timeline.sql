-- uses: distinct_actions, distinct_players, visible_markers, timeline_groups, timeline_roster_anchors
WITH details AS (
    SELECT format('action:{}:{}:{}', episode_id, step_index, seat_index) AS action_id,
        reasoning, message, perceived_threat_level, prompt_tokens, completion_tokens, reported_cost, error
    FROM distinct_actions
), seated AS (
    SELECT episode_id, player_id AS display_player_id, seat_index, model_name, role, team FROM distinct_players
)
SELECT episode_id, marker_id, marker_kind, action_id, group_id, group_order, group_label, phase_label,
    display_player_id, ifnull(seat_index, 999) AS display_seat_index,
    if(display_player_id = '__game__', 'Game outcome',
       display_player_id || ' · ' || ifnull(model_name, 'Unknown model')) AS player_label,
    actor_id, model_name, role, team, target_id,
    if(target_id = '-1', if(action_id IS NULL, 'No target selected', 'Abstain'), target_id) AS target_label,
    action_type, action_category, action_label, is_vote, day, phase, detailed_phase, action_round,
    step_index, batch_index, entry_index, created_at, outcome_type, outcome_description,
    grouping_status, timestamp_status, details.* EXCLUDE (action_id)
FROM visible_markers
JOIN timeline_groups USING (episode_id, group_id)
LEFT JOIN seated USING (episode_id, display_player_id)
LEFT JOIN details ON action_id = marker_id
UNION ALL BY NAME
SELECT * FROM timeline_roster_anchors
