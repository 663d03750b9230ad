-- uses: distinct_events
SELECT make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(created_at))))) AS hour_start, event_name,
    count(*) AS events,
    count(*) FILTER (public) AS public_events,
    count(*) FILTER ((payload -> 'has_error')::VARCHAR = 'true') AS error_events,
    max(created_at) AS latest_at
FROM distinct_events
WHERE created_at IS NOT NULL
GROUP BY ALL
