-- uses: accepted_spans
SELECT
    trace_id, span_id, make_timestamp((start_ns - (start_ns % 1000 + 1000) % 1000) // 1000)::DATE AS span_date,
    service_name, span_name, kind, start_ns, end_ns, status_code, min(arrival_ts) OVER copies AS first_arrival_ts,
    arrival_ts AS last_arrival_ts, count(*) OVER copies AS delivery_count
FROM accepted_spans
WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
WINDOW copies AS (PARTITION BY trace_id, span_id)
QUALIFY row_number() OVER (copies ORDER BY arrival_ts DESC, message_id DESC, span_position DESC) = 1
