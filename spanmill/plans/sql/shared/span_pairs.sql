-- uses: distinct_spans
SELECT
    p AS parent,
    c AS child,
    if(c.kind = 2, 'request', 'message') AS call_type,
    abs(c.start_ns::HUGEINT - p.start_ns) <= 30000000000 AS is_call
FROM distinct_spans c
JOIN distinct_spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
WHERE (p.kind = 3 AND c.kind = 2) OR (p.kind = 4 AND c.kind = 5)
