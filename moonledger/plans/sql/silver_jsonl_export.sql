-- uses: distinct_episodes, distinct_players, distinct_actions, distinct_events
WITH records AS (
    SELECT 'episodes' AS dataset, to_json(t) AS record FROM distinct_episodes t
    UNION ALL SELECT 'players', to_json(t) FROM distinct_players t
    UNION ALL SELECT 'actions', to_json(t) FROM distinct_actions t
    UNION ALL SELECT 'events', to_json(t) FROM distinct_events t
), cells AS (
    SELECT dataset, cell.key AS column_name, cell.value, cell.value ->> '$' AS text
    FROM records, LATERAL (SELECT unnest(map_entries(record::MAP(VARCHAR, JSON))) AS cell)
), exported AS (
    SELECT table_name[6:] AS dataset, column_name, data_type
    FROM information_schema.columns
    WHERE table_name IN ('game_episodes', 'game_players', 'game_actions', 'game_events')
)
SELECT dataset, column_name,
    count(cells.dataset) AS row_count,
    count(cells.dataset) - count(text) AS null_count,
    count(*) FILTER (IF(data_type = 'VARCHAR', text = '', text IN ('[]', 'false', '0', '0.0', '-0.0'))) AS empty_count,
    coalesce(sum(strlen(CASE data_type
        WHEN 'VARCHAR' THEN text
        WHEN 'VARCHAR[]' THEN array_to_string(value::VARCHAR[], '') END)), 0)::BIGINT AS text_bytes,
    max(IF(data_type LIKE 'TIMESTAMP%', text, NULL)::TIMESTAMPTZ) AS latest_at
FROM exported LEFT JOIN cells USING (dataset, column_name)
GROUP BY ALL
