-- uses: span_rows
WITH described AS (
    SELECT *, [
        {'key': a.key, 'text': coalesce(a.value.int_value::VARCHAR, a.value.string_value, a.value.bool_value::VARCHAR)}
        FOR a, i IN coalesce(resource_attributes, [])
        IF a.key IS NOT NULL AND list_position([b.key FOR b IN resource_attributes], a.key) = i
    ] AS pairs
    FROM span_rows
)
SELECT
    service_name, count(*) AS span_count, count(DISTINCT resource) AS resource_count,
    count(DISTINCT [p.text FOR p IN pairs IF p.key = 'service.instance.id'][1]) AS instance_count,
    count(DISTINCT (span_name, span_kind, http_method, http_status_code)) AS merged_series,
    count(DISTINCT (span_name, span_kind, http_method, http_status_code, resource)) AS unmerged_series
FROM (SELECT *, list_sort([p FOR p IN pairs IF p.text IS NOT NULL]) AS resource FROM described)
GROUP BY service_name
