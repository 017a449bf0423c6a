-- uses: accepted_spans
SELECT
    time_bucket(INTERVAL 15 SECOND, arrival_ts) AS window_start, service_name, status,
    count(*) FILTER (NOT is_repeat) AS request_count,
    sum(if(is_repeat, 0, duration))::BIGINT AS duration_ns,
    count(*) FILTER (is_repeat) AS repeat_count
FROM (
    SELECT *, trace_id IS NOT NULL AND span_id IS NOT NULL AND coalesce(
        lag(arrival_ts) OVER (PARTITION BY trace_id, span_id ORDER BY arrival_ts, message_id, span_position)
            >= arrival_ts - INTERVAL 20 MINUTE,
        false
    ) AS is_repeat
    FROM accepted_spans WHERE kind = 2
)
GROUP BY ALL
