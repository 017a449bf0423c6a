-- uses: distinct_spans
SELECT
    s.trace_id,
    first(s.service_name ORDER BY s.start_ns, s.span_id) FILTER (s.parent_span_id IS NULL) AS root_service,
    first(s.span_name ORDER BY s.start_ns, s.span_id) FILTER (s.parent_span_id IS NULL) AS root_name,
    min(s.start_ns) AS start_ns, max(s.end_ns) - min(s.start_ns) AS duration_ns, count(*) AS span_count,
    count(DISTINCT s.service_name) AS service_count, count(*) FILTER (s.status_code = 2) AS failed_count,
    count(*) - count(s.parent_span_id) AS root_count, count(s.parent_span_id) - count(p.span_id) AS orphan_count
FROM distinct_spans s
LEFT JOIN distinct_spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
GROUP BY s.trace_id
