-- uses: accepted_spans
SELECT
    message_id, span_position, arrival_ts, service_name, trace_id, span_id, parent_span_id, span_name, kind,
    coalesce(['INTERNAL', 'SERVER', 'CLIENT', 'PRODUCER', 'CONSUMER'][greatest(kind, 0)], 'UNSPECIFIED') AS span_kind,
    start_ns, end_ns, try_cast(duration AS BIGINT) AS duration_ns, status AS http_status, status_code,
    len([t FOR t IN json_type(span, '$.events[*]') IF t = 'OBJECT'])::INT AS event_count
FROM accepted_spans
