-- uses: accepted_spans
SELECT
    window_start, service_name, status,
    count(*) FILTER (NOT is_late AND NOT is_future) AS request_count,
    sum(if(is_late OR is_future, 0, duration))::BIGINT AS duration_ns,
    count(*) FILTER (is_late) AS late_count,
    count(*) FILTER (is_future) AS future_count
FROM (
    SELECT *, time_bucket(INTERVAL 15 SECOND, end_ts) AS window_start,
        arrival_ts > window_start + INTERVAL 25 SECOND AS is_late,
        arrival_ts < window_start - INTERVAL 60 SECOND AS is_future
    FROM accepted_spans WHERE kind = 2
)
GROUP BY ALL
