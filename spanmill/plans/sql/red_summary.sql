-- uses: accepted_spans
SELECT
    service_name, span_name, time_bucket(INTERVAL 5 MINUTE, arrival_ts) AS window_start, count(*) AS request_count,
    count(*) FILTER (is_error) AS error_count, count(*) / 300 AS request_rate, avg(is_error::INT) AS error_ratio,
    sum(duration) / 1e9 / count(*) AS mean_seconds
FROM accepted_spans WHERE kind = 2 GROUP BY ALL
