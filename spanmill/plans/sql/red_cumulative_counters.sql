-- uses: sample_steps
SELECT
    series_key, timestamp_ms, life_start_ms, sample_value AS window_value,
    sum(sample_value) OVER (PARTITION BY series_key, life_start_ms ORDER BY timestamp_ms) AS running_total
FROM (
    SELECT *,
        max(if(interval_ms <= 300000, NULL, timestamp_ms)) OVER (PARTITION BY series_key ORDER BY timestamp_ms)
            AS life_start_ms
    FROM sample_steps
    WHERE metric_name IN ('http_server_requests_seconds_count', 'http_server_requests_seconds_sum')
)
