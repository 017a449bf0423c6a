-- uses: span_pairs
WITH partnered AS (
    SELECT trace_id, span_id, bool_or(is_call) AS in_call
    FROM (SELECT child.trace_id, unnest([child.span_id, parent.span_id]) AS span_id, is_call FROM span_pairs)
    GROUP BY ALL
), judged AS (
    SELECT s.*, [a.value FOR a IN s.attributes IF a.key = 'peer.service'][1] AS v, CASE
        WHEN in_call IS NOT NULL THEN 'too_far'
        WHEN s.kind IN (3, 4) THEN 'no_callee'
        WHEN s.parent_span_id IS NULL THEN 'entry'
        WHEN p.span_id IS NULL THEN 'parent_missing'
        ELSE 'wrong_kind'
    END AS reason
    FROM distinct_spans s
    LEFT JOIN partnered USING (trace_id, span_id)
    LEFT JOIN distinct_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    WHERE s.kind BETWEEN 2 AND 5 AND in_call IS NOT TRUE
)
SELECT service_name, span_kind, coalesce(v.int_value::VARCHAR, v.string_value, v.bool_value::VARCHAR, '') AS peer,
    reason, count(*) AS span_count, count(*) FILTER (status_code = 2) AS failed_count
FROM judged GROUP BY ALL
