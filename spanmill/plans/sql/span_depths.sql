-- uses: distinct_spans
WITH RECURSIVE placed AS (
    SELECT s.trace_id, s.span_id, if(s.parent_span_id IS NULL, 'rooted', 'orphaned') AS state,
        s.span_id AS top_span_id, 0 AS depth
    FROM distinct_spans s ANTI JOIN distinct_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    UNION ALL
    SELECT c.trace_id, c.span_id, state, top_span_id, depth + 1
    FROM placed p JOIN distinct_spans c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
)
SELECT trace_id, span_id, coalesce(state, 'looped') AS tree_state, top_span_id, depth
FROM distinct_spans LEFT JOIN placed USING (trace_id, span_id)
