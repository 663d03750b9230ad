-- uses: silver_players as game_players, silver_actions as game_actions, silver_events as game_events, game_timeline
SELECT episode_id, marker_kind,
    count(*) AS markers,
    count(DISTINCT group_id) AS marker_groups,
    count(created_at) AS timed_markers,
    max(group_order) AS last_group_order
FROM game_timeline
GROUP BY ALL
