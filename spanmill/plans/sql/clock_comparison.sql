-- uses: accepted_spans
WITH windows AS (
    SELECT service_name, time_bucket(INTERVAL 15 SECOND, arrival_ts) AS arrived,
        time_bucket(INTERVAL 15 SECOND, end_ts) AS ended
    FROM accepted_spans WHERE kind = 2
), by_arrival AS (
    SELECT service_name, arrived AS window_start, count(*) AS arrivals, count(*) FILTER (arrived = ended) AS alike
    FROM windows GROUP BY ALL
), by_event AS (
    SELECT service_name, ended AS window_start, count(*) AS ends FROM windows GROUP BY ALL
)
SELECT service_name, window_start, coalesce(arrivals, 0) AS arrival_count, coalesce(ends, 0) AS event_count,
    coalesce(alike, 0) AS both_count, arrival_count - event_count AS difference
FROM by_arrival FULL JOIN by_event USING (service_name, window_start)
