-- uses: accepted_spans
SELECT
    make_timestamp((c.start_ns - (c.start_ns % 1000 + 1000) % 1000) // 1000) AS start_ts,
    greatest(p.arrival_ts, c.arrival_ts) AS later_arrival_ts,
    p.service_name AS caller, c.service_name AS callee, c.kind, 2 IN (p.status_code, c.status_code) AS failed,
    p.duration AS parent_ns, c.duration AS child_ns
FROM accepted_spans c
JOIN accepted_spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
WHERE ((p.kind = 3 AND c.kind = 2) OR (p.kind = 4 AND c.kind = 5))
    AND abs(p.start_ns::HUGEINT - c.start_ns) <= 30000000000
    AND abs(epoch_us(p.arrival_ts) - epoch_us(c.arrival_ts)) <= 300000000
QUALIFY row_number() OVER (
    PARTITION BY c.message_id, c.span_position ORDER BY p.arrival_ts, p.message_id, p.span_position
) = 1
