-- uses: distinct_spans
WITH RECURSIVE last_children AS (
    SELECT trace_id, parent_span_id, first(span_id ORDER BY end_ns DESC, span_id) AS span_id
    FROM distinct_spans WHERE kind <> 5 GROUP BY ALL
), paths AS (
    SELECT trace_id, span_id, span_id AS root_span_id, 0 AS path_step FROM distinct_spans WHERE parent_span_id IS NULL
    UNION ALL
    SELECT c.trace_id, c.span_id, root_span_id, path_step + 1
    FROM paths p JOIN last_children c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
)
SELECT
    trace_id, span_id, root_span_id, path_step, service_name, span_name, greatest(duration, 0)::BIGINT AS duration_ns,
    greatest(duration_ns - lead(duration_ns, 1, 0) OVER (PARTITION BY trace_id, root_span_id ORDER BY path_step), 0)
        AS own_ns
FROM paths JOIN distinct_spans USING (trace_id, span_id)
