-- uses: accepted_spans
SELECT
    window_end::DATE AS sample_date, 'http_server_requests_seconds' || unnest(['_count', '_sum']) AS metric_name,
    service_name, 'SERVER' AS span_kind, status, epoch_ms(window_end) AS timestamp_ms,
    unnest([requests, seconds]) AS sample_value
FROM (
    SELECT service_name, status, time_bucket(INTERVAL 15 SECOND, end_ts) + INTERVAL 15 SECOND AS window_end,
        count(*) AS requests, sum(duration) / 1e9 AS seconds
    FROM accepted_spans WHERE kind = 2 GROUP BY ALL
)
