SELECT
    * EXCLUDE (parsed) REPLACE (make_timestamp(epoch_us(arrival_ts)) AS arrival_ts),
    CASE WHEN json_type(parsed) = 'OBJECT'
        AND list_has_all(['ARRAY', 'NULL'], flatten([
            [json_type(parsed, '$.resourceSpans')],
            json_type(parsed, '$.resourceSpans[*].resource.attributes'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].spans'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].spans[*].attributes'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].spans[*].events'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].spans[*].events[*].attributes')
        ]))
        AND list_has_all(['OBJECT', 'NULL'], flatten([
            json_type(parsed, '$.resourceSpans[*]'),
            json_type(parsed, '$.resourceSpans[*].resource'),
            json_type(parsed, '$.resourceSpans[*].resource.attributes[*]'),
            json_type(parsed, '$.resourceSpans[*].resource.attributes[*].value'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*]'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].scope'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].spans[*]'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].spans[*].status'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].spans[*].attributes[*]'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].spans[*].attributes[*].value'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].spans[*].events[*]'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].spans[*].events[*].attributes[*]'),
            json_type(parsed, '$.resourceSpans[*].scopeSpans[*].spans[*].events[*].attributes[*].value')
        ]))
    THEN parsed END AS document
FROM (SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload::JSON END AS parsed FROM trace_messages)
