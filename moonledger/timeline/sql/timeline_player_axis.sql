-- uses: game_timeline
SELECT episode_id, player_label,
    min(t.display_seat_index) AS display_seat_index,
    (rank() OVER (PARTITION BY episode_id ORDER BY min(t.display_seat_index), player_label NULLS LAST))::INT
        AS axis_position,
    count(*) FILTER (marker_kind <> 'roster') AS visible_markers
FROM game_timeline t
GROUP BY episode_id, player_label
