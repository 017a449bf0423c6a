-- uses: requests
SELECT
    *,
    100 * sum(bad_count) OVER short / sum(request_count) OVER short AS burn_5m,
    100 * sum(bad_count) OVER long / sum(request_count) OVER long AS burn_60m,
    100 * sum(bad_count) OVER in_time / sum(request_count) OVER in_time AS burn_total
FROM (
    SELECT service_name, date_trunc('minute', arrival_ts) AS window_start, count(*) AS request_count,
        count(*) FILTER (is_error OR duration > 250000000) AS bad_count
    FROM requests GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY service_name ORDER BY window_start),
    short AS (PARTITION BY service_name ORDER BY window_start RANGE INTERVAL 4 MINUTE PRECEDING),
    long AS (PARTITION BY service_name ORDER BY window_start RANGE INTERVAL 59 MINUTE PRECEDING)
