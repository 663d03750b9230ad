-- uses: kept_bundles
SELECT episode_id, element.* EXCLUDE (episode_id),
    element.is_alive_final IS TRUE AND element.is_winner IS TRUE AS is_alive_winner
FROM (SELECT episode_id, unnest(players) AS element FROM kept_bundles)
