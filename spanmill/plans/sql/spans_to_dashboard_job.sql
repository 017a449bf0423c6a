-- uses: requests
SELECT service_name, date_trunc('minute', arrival_ts) AS window_start, count(*) AS request_count,
    count(*) / 60 AS request_rate, avg(is_error::INT) AS error_ratio, sum(duration) / 1e9 / count(*) AS mean_seconds
FROM requests GROUP BY ALL
