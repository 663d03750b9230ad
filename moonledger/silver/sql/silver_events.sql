-- uses: kept_bundles
WITH flat AS (
    SELECT episode_id, element.* EXCLUDE (episode_id)
    FROM (SELECT episode_id, unnest(events) AS element FROM kept_bundles)
)
SELECT *,
    CASE
        WHEN NOT regexp_matches(created_at_raw, '^\d{4}-\d{2}-\d{2}') THEN NULL
        WHEN regexp_matches(created_at_raw, ':.*[Z+-]') THEN try_cast(created_at_raw AS TIMESTAMPTZ)
        ELSE make_timestamptz(epoch_us(try_cast(created_at_raw AS TIMESTAMP)))
    END AS created_at
FROM flat
