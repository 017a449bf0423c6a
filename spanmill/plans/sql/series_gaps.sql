-- uses: sample_steps
WITH usual AS (
    SELECT series_key, list(interval_ms ORDER BY interval_ms)[(count(*) + 1) // 2] AS usual_ms
    FROM sample_steps
    WHERE interval_ms IS NOT NULL AND NOT starts_with(metric_name, 'http_server_requests_seconds')
    GROUP BY series_key
)
SELECT series_key, timestamp_ms - interval_ms AS gap_start_ms, timestamp_ms AS gap_end_ms, usual_ms,
    interval_ms > 300000 AS beyond_expiry
FROM sample_steps JOIN usual USING (series_key)
WHERE 2 * interval_ms > 3 * usual_ms
