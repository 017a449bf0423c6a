-- uses: finite_samples
SELECT
    coalesce(c.tags['serviceName'], '') AS service_name, time_bucket(INTERVAL 5 MINUTE, c.sample_ts) AS window_start,
    sum(c.sample_value) AS requests, sum(c.sample_value) / 300 AS request_rate,
    sum(if(
        regexp_full_match(c.tags['status'], '[0-9]+') AND try_cast(c.tags['status'] AS DOUBLE) >= 500, c.sample_value, 0
    )) / nullif(sum(c.sample_value), 0) AS error_ratio,
    sum(s.sample_value) / nullif(sum(c.sample_value) FILTER (s.sample_value IS NOT NULL), 0) AS mean_seconds
FROM finite_samples c
LEFT JOIN finite_samples s
    ON s.metric_name = 'http_server_requests_seconds_sum' AND s.label_set = c.label_set
    AND s.timestamp_ms = c.timestamp_ms
WHERE c.metric_name = 'http_server_requests_seconds_count'
GROUP BY ALL
