-- uses: timed_spans
SELECT time_bucket(INTERVAL 15 SECOND, arrival_ts) AS window_start, service_name, span_name, span_kind, http_method,
    http_status_code, count(*) AS calls
FROM timed_spans GROUP BY ALL
