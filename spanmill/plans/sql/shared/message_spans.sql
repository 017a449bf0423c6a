-- uses: message_resources
SELECT
    message_id,
    arrival_ts,
    (row_number() OVER (PARTITION BY message_id ORDER BY entry_number, span_number) - 1)::INT AS span_position,
    coalesce(service ->> '$.value.stringValue', 'UNKNOWN') AS service_name,
    nullif(span ->> 'traceId', '') AS trace_id,
    nullif(span ->> 'spanId', '') AS span_id,
    nullif(span ->> 'parentSpanId', '') AS parent_span_id,
    coalesce(span ->> 'name', '') AS span_name,
    try_cast(regexp_extract(coalesce(span ->> 'kind', '0'), '^-?[0-9]+$') AS INT) AS kind,
    try_cast(regexp_extract(span ->> 'startTimeUnixNano', '^-?[0-9]+$') AS BIGINT) AS start_ns,
    try_cast(regexp_extract(span ->> 'endTimeUnixNano', '^-?[0-9]+$') AS BIGINT) AS end_ns,
    coalesce(try_cast(regexp_extract(span ->> '$.status.code', '^-?[0-9]+$') AS INT), 0) AS status_code,
    [a FOR a IN json_extract(span, '$.attributes[*]') IF (a ->> 'key') = 'http.response.status_code'][1] AS response,
    span,
    resource
FROM (
    SELECT message_id, arrival_ts, entry_number, service, entry -> 'resource' AS resource,
        unnest(listed) AS span, generate_subscripts(listed, 1) AS span_number
    FROM (SELECT *, json_extract(entry, '$.scopeSpans[*].spans[*]') AS listed FROM message_resources)
)
WHERE json_type(span) = 'OBJECT'
