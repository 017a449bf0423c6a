-- uses: distinct_spans
WITH RECURSIVE below AS (
    SELECT trace_id, span_id, span_id AS caller_id, service_name AS caller_service, span_name AS caller_name, 1 AS steps
    FROM distinct_spans WHERE kind IN (2, 5)
    UNION ALL
    SELECT c.trace_id, c.span_id, caller_id, caller_service, caller_name, steps + 1
    FROM below p JOIN distinct_spans c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
    WHERE c.kind NOT IN (2, 5)
)
SELECT
    caller_service, caller_name, service_name AS callee_service, span_name AS callee_name, count(*) AS call_count,
    count(*) FILTER (status_code = 2) AS failed_count, sum(duration)::BIGINT AS callee_ns, max(steps) AS max_steps
FROM below p JOIN distinct_spans c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
WHERE c.kind IN (2, 5) AND c.span_id <> caller_id
GROUP BY ALL
