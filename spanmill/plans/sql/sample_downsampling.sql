-- uses: finite_samples
SELECT
    series_key, time_bucket(INTERVAL 5 MINUTE, sample_ts) AS window_start, count(*) AS sample_count,
    min(sample_value) AS value_min, max(sample_value) AS value_max, sum(sample_value) AS value_sum,
    max(timestamp_ms) AS last_ms, arg_max(sample_value, timestamp_ms) AS value_last
FROM finite_samples GROUP BY ALL
