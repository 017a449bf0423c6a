-- uses: timed_spans
SELECT
    date_trunc('minute', arrival_ts) AS window_start, service_name, span_name, span_kind, http_method,
    http_status_code, ['0.1', '1', '2', '6', '10', '100', '250', '+Inf'][bucket + 1] AS le,
    count(*) FILTER (bucket_index = bucket) AS bucket_count,
    count(*) FILTER (bucket_index <= bucket) AS cumulative_count,
    sum(greatest(duration, 0))::BIGINT AS duration_ns
FROM (SELECT *, unnest(range(8)) AS bucket FROM timed_spans)
GROUP BY ALL
