-- uses: sample_steps
WITH merged AS (
    SELECT
        metric_name || '{' || coalesce(array_to_string([
            p.name || '="' || replace(replace(replace(p.value, '\', '\\'), '"', '\"'), chr(10), '\n') || '"'
            FOR p IN label_set IF p.name <> 'instance'
        ], ','), '') || '}' AS merged_key,
        timestamp_ms - (timestamp_ms % 60000 + 60000) % 60000 + 60000 AS end_ms, series_key AS source_key, increase
    FROM sample_steps
    WHERE ends_with(metric_name, '_total') OR starts_with(metric_name, 'duration_milliseconds_')
)
SELECT merged_key AS series_key, end_ms AS timestamp_ms, count(DISTINCT source_key) AS source_count,
    sum(coalesce(sum(increase), 0)) OVER (PARTITION BY merged_key ORDER BY end_ms) AS sample_value
FROM merged GROUP BY merged_key, end_ms
