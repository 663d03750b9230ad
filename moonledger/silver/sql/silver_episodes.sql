-- uses: kept_bundles
SELECT episode_id, element.* EXCLUDE (episode_id)
FROM (SELECT episode_id, unnest(episodes) AS element FROM kept_bundles)
