WITH hashed AS (
    SELECT source_path, episode_id, source_sha256,
        min(source_path) OVER (PARTITION BY source_sha256) AS kept_path,
        count(*) OVER (PARTITION BY source_sha256) AS copies
    FROM episode_bundles
), claimed AS (
    SELECT *, count(*) FILTER (source_path = kept_path) OVER (PARTITION BY episode_id) AS episode_sources FROM hashed
)
SELECT *,
    CASE WHEN source_path <> kept_path THEN 'copy' WHEN episode_sources > 1 THEN 'conflict' ELSE 'kept' END AS status
FROM claimed
