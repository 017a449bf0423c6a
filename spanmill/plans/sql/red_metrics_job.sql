-- uses: accepted_spans
SELECT
    'http_server_requests_seconds' || unnest(['_count', '_sum']) AS metric_name,
    service_name, 'SERVER' AS span_kind, status, timestamp_ms, unnest([requests, seconds]) AS sample_value
FROM (
    SELECT service_name, status, epoch_ms(time_bucket(INTERVAL 15 SECOND, arrival_ts)) + 15000 AS timestamp_ms,
        count(*) AS requests, sum(duration) / 1e9 AS seconds
    FROM accepted_spans WHERE kind = 2 GROUP BY ALL
)
