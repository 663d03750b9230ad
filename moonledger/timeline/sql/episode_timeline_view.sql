-- uses: game_timeline
WITH newest AS (
    SELECT episode_id, marker_id, marker_kind, group_order, group_label, phase_label, display_seat_index, player_label,
        action_label, target_label, outcome_type, created_at, message, reasoning
    FROM game_timeline
    WHERE episode_id = (SELECT max(episode_id) FROM game_actions)
)
SELECT 'all' AS selection, * FROM newest
UNION ALL
SELECT 'Day 1', * FROM newest WHERE phase_label = 'Day 1'
