-- uses: accepted_spans
WITH marked AS (
    SELECT *,
        arrival_ts > lag(arrival_ts) OVER (PARTITION BY trace_id ORDER BY arrival_ts) + INTERVAL 30 SECOND AS opens
    FROM accepted_spans WHERE trace_id IS NOT NULL
)
SELECT
    trace_id, min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts,
    count(DISTINCT message_id) AS message_count, count(*) AS delivery_count, count(DISTINCT span_id) AS span_count,
    count(DISTINCT service_name) AS service_count, bool_or(parent_span_id IS NULL) AS has_root,
    bool_or(status_code = 2) AS has_failure
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY trace_id ORDER BY arrival_ts) AS fragment FROM marked)
GROUP BY trace_id, fragment
