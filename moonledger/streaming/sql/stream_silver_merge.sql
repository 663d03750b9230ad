-- uses: silver_source_selection, kept_bundles
SELECT episode_id, status, episode_sources AS sources, kept.source_path,
    ifnull(len(episodes), 0) AS episode_rows,
    ifnull(len(players), 0) AS player_rows,
    ifnull(len(actions), 0) AS action_rows,
    ifnull(len(events), 0) AS event_rows
FROM (SELECT DISTINCT episode_id, episode_sources, if(status = 'kept', 'published', status) AS status
      FROM silver_source_selection WHERE status <> 'copy')
LEFT JOIN kept_bundles kept USING (episode_id)
