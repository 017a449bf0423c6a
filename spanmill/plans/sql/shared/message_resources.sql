-- uses: trace_documents
SELECT
    *,
    [a FOR a IN json_extract(entry, '$.resource.attributes[*]') IF (a ->> 'key') = 'service.name'][1] AS service
FROM (
    SELECT message_id, arrival_ts, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_number
    FROM (SELECT *, json_extract(document, '$.resourceSpans[*]') AS entries FROM trace_documents)
)
