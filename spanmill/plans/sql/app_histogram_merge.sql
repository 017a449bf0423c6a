-- uses: distinct_points
WITH compared AS (
    SELECT *, lag(counts) OVER in_time AS counts_before, lag(start_ns) OVER in_time AS start_before
    FROM distinct_points WHERE metric_type = 'histogram'
    WINDOW in_time AS (PARTITION BY source ORDER BY timestamp_ms)
), buckets AS (
    SELECT *, generate_subscripts(counts, 1) AS bucket,
        start_ns IS DISTINCT FROM start_before OR len([c FOR c, i IN counts IF c < counts_before[i]]) > 0 AS restarted
    FROM compared
)
SELECT
    service_name, metric_name, coalesce(array_to_string(bound_texts, ','), '') AS bounds,
    time_bucket(INTERVAL 5 MINUTE, make_timestamp(timestamp_ms * 1000)) AS window_start,
    (bucket - 1)::INT AS bucket_index,
    sum(CASE
        WHEN is_delta THEN counts[bucket]
        WHEN counts_before IS NULL THEN 0
        WHEN restarted THEN counts[bucket]
        ELSE counts[bucket] - counts_before[bucket]
    END)::BIGINT AS observation_count
FROM buckets GROUP BY ALL
