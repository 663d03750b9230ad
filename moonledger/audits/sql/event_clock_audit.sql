-- uses: distinct_events
WITH ticks AS (
    SELECT episode_id, created_at,
        epoch_us(created_at) - lag(epoch_us(created_at) IGNORE NULLS)
            OVER (PARTITION BY episode_id ORDER BY batch_index, entry_index) AS tick
    FROM distinct_events
)
SELECT episode_id,
    count(*) AS events,
    count(*) - count(created_at) AS untimed_events,
    min(created_at) AS earliest_at,
    max(created_at) AS latest_at,
    count(*) FILTER (tick < 0) AS backward_events,
    ifnull(max(-tick) FILTER (tick < 0), 0) AS max_backward_micros,
    ifnull(max(tick) FILTER (tick > 0), 0) AS max_forward_micros
FROM ticks
GROUP BY ALL
