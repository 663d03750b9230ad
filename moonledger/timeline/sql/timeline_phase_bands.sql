-- uses: game_timeline
SELECT episode_id, group_label, phase,
    min(t.group_order) AS group_order,
    (rank() OVER (PARTITION BY episode_id ORDER BY min(t.group_order)))::INT AS axis_position,
    count(*) FILTER (marker_kind <> 'roster') AS visible_markers,
    count(*) FILTER (marker_kind = 'roster') AS roster_markers
FROM game_timeline t
GROUP BY episode_id, group_label, phase
