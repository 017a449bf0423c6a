-- uses: accepted_spans
SELECT
    service_name, date_trunc('minute', arrival_ts) - to_minutes(back) AS window_start, count(*) AS request_count,
    count(*) / 300 AS request_rate, avg(is_error::INT) AS error_ratio,
    sum(duration) / 1e9 / count(*) AS mean_seconds, max(duration) / 1e9 AS max_seconds
FROM (SELECT *, unnest(range(5)) AS back FROM accepted_spans WHERE kind = 2)
GROUP BY ALL
