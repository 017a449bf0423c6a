-- uses: stored_samples
SELECT
    series_key, count(*) AS sample_count, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
    count(*) FILTER (isfinite(sample_value)) AS finite_count,
    coalesce(sum(sample_value) FILTER (isfinite(sample_value)), 0) AS finite_sum
FROM stored_samples GROUP BY ALL
