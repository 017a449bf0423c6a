SELECT
    request_id,
    CASE WHEN json_type(parsed) = 'OBJECT'
        AND list_has_all(['ARRAY', 'NULL'], flatten([
            [json_type(parsed, '$.resourceMetrics')],
            json_type(parsed, '$.resourceMetrics[*].resource.attributes'),
            json_type(parsed, '$.resourceMetrics[*].scopeMetrics'),
            json_type(parsed, '$.resourceMetrics[*].scopeMetrics[*].metrics'),
            json_type(bodies, '$[*].dataPoints'),
            json_type(bodies, '$[*].dataPoints[*].attributes'),
            json_type(bodies, '$[*].dataPoints[*].bucketCounts'),
            json_type(bodies, '$[*].dataPoints[*].explicitBounds')
        ]))
        AND list_has_all(['OBJECT', 'NULL'], flatten([
            json_type(parsed, '$.resourceMetrics[*]'),
            json_type(parsed, '$.resourceMetrics[*].resource'),
            json_type(parsed, '$.resourceMetrics[*].resource.attributes[*]'),
            json_type(parsed, '$.resourceMetrics[*].resource.attributes[*].value'),
            json_type(parsed, '$.resourceMetrics[*].scopeMetrics[*]'),
            json_type(parsed, '$.resourceMetrics[*].scopeMetrics[*].scope'),
            json_type(parsed, '$.resourceMetrics[*].scopeMetrics[*].metrics[*]'),
            json_type(bodies, '$[*]'),
            json_type(bodies, '$[*].dataPoints[*]'),
            json_type(bodies, '$[*].dataPoints[*].attributes[*]'),
            json_type(bodies, '$[*].dataPoints[*].attributes[*].value')
        ]))
    THEN parsed END AS document
FROM (
    SELECT
        request_id,
        CASE WHEN json_valid(payload) THEN payload::JSON END AS parsed,
        to_json(list_concat(
            json_extract(parsed, '$.resourceMetrics[*].scopeMetrics[*].metrics[*].gauge'),
            json_extract(parsed, '$.resourceMetrics[*].scopeMetrics[*].metrics[*].sum'),
            json_extract(parsed, '$.resourceMetrics[*].scopeMetrics[*].metrics[*].histogram')
        )) AS bodies
    FROM metric_messages
)
