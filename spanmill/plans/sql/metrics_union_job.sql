-- uses: point_components, timed_spans
WITH flushed AS (
    SELECT DISTINCT service_name, span_name, span_kind, http_method, http_status_code,
        epoch_ms(time_bucket(INTERVAL 15 SECOND, arrival_ts)) + 15000 AS timestamp_ms
    FROM timed_spans
), samples AS (
    SELECT 'app' AS origin, service_name AS job, timestamp_ms, store_name || suffix AS metric_name FROM point_components
    UNION ALL
    SELECT 'spans', service_name, timestamp_ms, unnest(list_concat(
        ['calls_total', 'duration_milliseconds_count', 'duration_milliseconds_sum'],
        ['duration_milliseconds_bucket' FOR bucket IN range(8)]
    ))
    FROM flushed
)
SELECT origin, job, metric_name, count(*) AS sample_count, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM samples GROUP BY ALL
