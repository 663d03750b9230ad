-- uses: distinct_players, visible_markers, timeline_groups
WITH openers AS (
    SELECT DISTINCT ON (episode_id, phase_label) episode_id, group_id, group_order, group_label, phase_label, day, phase
    FROM timeline_groups JOIN visible_markers USING (episode_id, group_id)
    ORDER BY group_order
)
SELECT episode_id, format('roster:{}:{}:{}', episode_id, phase_label, player_id) AS marker_id, 'roster' AS marker_kind,
    group_id, group_order, group_label, phase_label, player_id AS display_player_id, seat_index AS display_seat_index,
    player_id || ' · ' || model_name AS player_label, model_name, role, team,
    'Roster' AS action_label, false AS is_vote, day, phase, 'Roster anchor' AS grouping_status
FROM openers JOIN distinct_players USING (episode_id)
