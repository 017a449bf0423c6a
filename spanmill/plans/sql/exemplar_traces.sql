-- uses: distinct_spans
WITH exemplars AS (
    SELECT trace_id, span_id, true AS chosen
    FROM distinct_spans
    WHERE kind = 2 AND duration > 250000000
    QUALIFY row_number() OVER (
        PARTITION BY service_name, date_trunc('minute', arrival_ts) ORDER BY end_ns DESC, trace_id DESC, span_id DESC
    ) = 1
)
SELECT trace_id, span_id, parent_span_id, service_name, span_name, duration::BIGINT AS duration_ns,
    chosen IS NOT NULL AS is_exemplar
FROM distinct_spans LEFT JOIN exemplars USING (trace_id, span_id)
WHERE trace_id IN (SELECT trace_id FROM exemplars)
