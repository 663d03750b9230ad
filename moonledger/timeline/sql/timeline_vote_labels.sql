-- uses: game_timeline
SELECT episode_id, marker_id, group_order, group_label, player_label, action_label, target_label
FROM game_timeline
WHERE marker_kind = 'action' AND is_vote AND target_label IS NOT NULL
