-- uses: metric_documents
WITH resources AS (
    SELECT request_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_number
    FROM (SELECT *, json_extract(document, '$.resourceMetrics[*]') AS entries FROM metric_documents)
), senders AS (
    SELECT
        request_id,
        entry_number,
        json_extract(entry, '$.resource.attributes[*]') AS described,
        json_extract(entry, '$.scopeMetrics[*].metrics[*]') AS listed
    FROM resources
), metrics AS (
    SELECT
        request_id,
        entry_number,
        [a FOR a IN described IF (a ->> 'key') = 'service.name'][1] AS service,
        [a FOR a IN described IF (a ->> 'key') = 'service.instance.id'][1] AS instance,
        unnest(listed) AS metric,
        generate_subscripts(listed, 1) AS metric_number
    FROM senders
)
SELECT
    request_id,
    entry_number,
    metric_number,
    coalesce(service ->> '$.value.stringValue', 'UNKNOWN') AS service_name,
    coalesce(
        instance ->> '$.value.intValue', instance ->> '$.value.stringValue', instance ->> '$.value.boolValue', ''
    ) AS instance_id,
    coalesce(metric ->> 'name', '') AS metric_name,
    coalesce(metric ->> 'unit', '') AS unit,
    [t FOR t IN ['gauge', 'sum', 'histogram'] IF (metric ->> t) IS NOT NULL][1] AS metric_type,
    json_extract(metric, '$.' || metric_type) AS body,
    metric_type <> 'gauge' AND coalesce((body ->> 'aggregationTemporality') = '1', false) AS is_delta,
    metric_type = 'sum' AND coalesce((body ->> 'isMonotonic') = 'true', false) AS is_monotonic
FROM metrics
WHERE json_type(metric) = 'OBJECT'
