-- uses: message_spans
WITH scopes AS (
    SELECT * FROM (SELECT *, unnest(json_extract(entry, '$.scopeSpans[*]')) AS scope FROM message_resources)
    WHERE json_type(scope) = 'OBJECT'
), objects AS (
    SELECT message_id, json_extract(entry, '$.resource') AS object, ['attributes'] AS known FROM message_resources
    UNION ALL
    SELECT message_id, unnest(json_extract(entry, '$.resource.attributes[*].value')), ['stringValue', 'intValue']
    FROM message_resources
    UNION ALL
    SELECT message_id, unnest(json_extract(span, '$.attributes[*].value')), ['stringValue', 'intValue']
    FROM message_spans
)
SELECT message_id, 'bad_json' AS reason FROM trace_documents WHERE document IS NULL
UNION
SELECT message_id, 'missing_list' FROM trace_documents
WHERE document IS NOT NULL AND (document ->> 'resourceSpans') IS NULL
UNION
SELECT message_id, 'missing_list' FROM message_resources
WHERE json_type(entry) = 'OBJECT' AND (entry ->> 'scopeSpans') IS NULL
UNION
SELECT message_id, 'missing_list' FROM scopes WHERE (scope ->> 'spans') IS NULL
UNION
SELECT message_id, 'bad_resource' FROM scopes
WHERE (entry ->> '$.resource.attributes') IS NULL
    OR (service IS NOT NULL AND (service ->> '$.value.stringValue') IS NULL)
UNION
SELECT message_id, 'foreign_field' FROM objects
WHERE len([k FOR k IN json_keys(object) IF NOT list_contains(known, k) AND (object ->> k) IS NOT NULL]) > 0
UNION
SELECT message_id, 'bad_kind' FROM message_spans WHERE kind IS NULL OR (span ->> 'kind') IS NULL
UNION
SELECT message_id, 'bad_time' FROM message_spans
WHERE (start_ns IS NULL AND (kind = 2 OR (span ->> 'startTimeUnixNano') IS NOT NULL))
    OR (end_ns IS NULL AND (kind = 2 OR (span ->> 'endTimeUnixNano') IS NOT NULL))
UNION
SELECT message_id, 'bad_status' FROM message_spans
WHERE kind = 2
    AND ((span ->> 'attributes') IS NULL OR (response IS NOT NULL AND (response ->> '$.value.intValue') IS NULL))
