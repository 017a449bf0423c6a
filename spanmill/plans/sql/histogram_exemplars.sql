-- uses: timed_spans
SELECT
    time_bucket(INTERVAL 15 SECOND, arrival_ts) AS window_start, service_name, span_name, span_kind, http_method,
    http_status_code, bucket_index, trace_id, span_id, end_ns, greatest(duration, 0)::BIGINT AS duration_ns
FROM timed_spans
WHERE trace_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY window_start, service_name, span_name, span_kind, http_method, http_status_code, bucket_index
    ORDER BY end_ns DESC, trace_id DESC, span_id DESC NULLS LAST, duration DESC
) = 1
