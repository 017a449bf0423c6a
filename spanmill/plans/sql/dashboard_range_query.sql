-- uses: stored_samples
WITH reachable AS (
    SELECT *, epoch_ms(date_trunc('minute', sample_ts)) + 60000 * unnest(range(6)) AS step_ms
    FROM stored_samples WHERE metric_name IN ('process_memory_bytes', 'queue_depth')
), newest AS (
    SELECT * FROM reachable
    WHERE timestamp_ms <= step_ms AND timestamp_ms > step_ms - 300000
    QUALIFY timestamp_ms = max(timestamp_ms) OVER (PARTITION BY series_key, step_ms)
)
SELECT metric_name, coalesce(tags['job'], '') AS job, step_ms, count(*) AS series_count,
    sum(sample_value) AS value_sum, max(sample_value) AS value_max
FROM newest WHERE isfinite(sample_value) GROUP BY ALL
