-- uses: logical_keys
SELECT episode_id, dataset, count(local_key) AS row_count
FROM (SELECT DISTINCT episode_id, unnest(['episodes', 'players', 'actions', 'events']) AS dataset FROM logical_keys)
LEFT JOIN logical_keys USING (episode_id, dataset)
GROUP BY ALL
