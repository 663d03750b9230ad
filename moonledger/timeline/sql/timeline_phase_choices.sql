-- uses: distinct_episodes, game_timeline
SELECT episode_id, phase_label,
    min(group_order) AS first_group_order, max(group_order) AS last_group_order, count(*) AS markers, title, winner_team
FROM game_timeline LEFT JOIN distinct_episodes USING (episode_id)
WHERE marker_kind <> 'roster'
GROUP BY ALL
