-- uses: distinct_spans
WITH clipped AS (
    SELECT p.trace_id, p.span_id, greatest(c.start_ns, p.start_ns) AS low, least(c.end_ns, p.end_ns) AS high
    FROM distinct_spans c
    JOIN distinct_spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id AND p.span_id <> c.span_id
), stretches AS (
    SELECT *, sum(step) OVER in_time AS running, lead(moment) OVER in_time - moment AS length
    FROM (
        SELECT trace_id, span_id, unnest([low, high]) AS moment, unnest([1, -1]) AS step FROM clipped WHERE low < high
    )
    WINDOW in_time AS (PARTITION BY trace_id, span_id ORDER BY moment)
), waits AS (
    SELECT trace_id, span_id, sum(length) AS waited FROM stretches WHERE running > 0 GROUP BY ALL
)
SELECT
    service_name, span_name, span_kind, count(*) AS span_count, sum(greatest(duration, 0))::BIGINT AS total_ns,
    sum(greatest(duration, 0) - coalesce(waited, 0))::BIGINT AS self_ns,
    max(greatest(duration, 0) - coalesce(waited, 0))::BIGINT AS max_self_ns
FROM distinct_spans LEFT JOIN waits USING (trace_id, span_id)
GROUP BY ALL
