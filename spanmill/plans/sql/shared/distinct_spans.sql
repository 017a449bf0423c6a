-- uses: timed_spans
SELECT * FROM timed_spans
WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY record_id) = 1
