-- uses: timed_spans
WITH chosen AS (
    SELECT * FROM timed_spans
    WHERE trace_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY time_bucket(INTERVAL 15 SECOND, arrival_ts), service_name, span_name, span_kind, http_method,
            http_status_code, bucket_index
        ORDER BY end_ns DESC, trace_id DESC, span_id DESC NULLS LAST, duration DESC
    ) = 1
), sent AS (
    SELECT
        'duration_milliseconds_bucket{' || array_to_string([
            p[1] || '="' || replace(replace(replace(p[2], '\', '\\'), '"', '\"'), chr(10), '\n') || '"'
            FOR p IN [
                ['http_method', http_method], ['http_status_code', http_status_code], ['job', service_name],
                ['le', ['0.1', '1', '2', '6', '10', '100', '250', '+Inf'][bucket_index + 1]],
                ['span_kind', span_kind], ['span_name', span_name]
            ] IF p[2] <> ''
        ], ',') || '}' AS series_key,
        trace_id, coalesce(span_id, '') AS span_id,
        (end_ns - (end_ns % 1000000 + 1000000) % 1000000) // 1000000 AS timestamp_ms, greatest(duration, 0) / 1e6 AS value
    FROM chosen
)
SELECT series_key, trace_id, span_id, timestamp_ms, count(*) AS sent_count, max(value) AS duration_ms
FROM sent GROUP BY ALL
