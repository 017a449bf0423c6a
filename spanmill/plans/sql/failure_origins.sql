-- uses: distinct_spans
WITH RECURSIVE failed AS (
    SELECT trace_id, span_id, parent_span_id, service_name, span_name FROM distinct_spans WHERE status_code = 2
), below AS (
    SELECT s.*, s.service_name AS surface_service, s.parent_span_id IS NULL AS at_root, 0 AS steps
    FROM failed s ANTI JOIN failed p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    UNION ALL
    SELECT c.*, surface_service, at_root, steps + 1
    FROM below p JOIN failed c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
)
SELECT
    service_name AS origin_service, span_name AS origin_name, surface_service, count(*) AS origin_count,
    count(DISTINCT trace_id) AS trace_count, max(steps) AS max_steps, count(*) FILTER (at_root) AS reached_root_count
FROM below s ANTI JOIN failed c ON c.trace_id = s.trace_id AND c.parent_span_id = s.span_id
GROUP BY ALL
