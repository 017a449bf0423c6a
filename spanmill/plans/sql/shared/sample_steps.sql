-- uses: finite_samples
SELECT
    *,
    timestamp_ms - lag(timestamp_ms) OVER in_time AS interval_ms,
    coalesce(sample_value < lag(sample_value) OVER in_time, false) AS is_reset,
    if(is_reset, sample_value, sample_value - lag(sample_value) OVER in_time) AS increase
FROM finite_samples
WINDOW in_time AS (PARTITION BY series_key ORDER BY timestamp_ms)
