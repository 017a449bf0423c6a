-- uses: message_spans
SELECT message_id, -1 AS span_position, arrival_ts, 'bad_json' AS reason FROM trace_documents WHERE document IS NULL
UNION ALL
SELECT message_id, span_position, arrival_ts, if(start_ns IS NULL OR end_ns IS NULL, 'bad_time', 'bad_kind')
FROM message_spans WHERE start_ns IS NULL OR end_ns IS NULL OR kind IS NULL
