-- uses: sample_steps
SELECT series_key, timestamp_ms, sample_value, is_reset, increase, increase / (interval_ms / 1000) AS rate
FROM sample_steps
WHERE ends_with(metric_name, '_total') OR starts_with(metric_name, 'duration_milliseconds_')
