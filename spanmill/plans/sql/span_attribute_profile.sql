-- uses: event_rows
WITH lists AS (
    SELECT service_name, 'resource' AS attribute_level, resource_attributes AS items FROM span_rows
    UNION ALL SELECT service_name, 'span', attributes FROM span_rows
    UNION ALL SELECT service_name, 'event', event.attributes FROM event_rows
), firsts AS (
    SELECT service_name, attribute_level, unnest(
        [a FOR a, i IN items IF a.key IS NOT NULL AND list_position([b.key FOR b IN items], a.key) = i],
        recursive := true
    )
    FROM lists
), typed AS (
    SELECT *, CASE
        WHEN int_value IS NOT NULL THEN 'int'
        WHEN string_value IS NOT NULL THEN 'string'
        WHEN bool_value IS NOT NULL THEN 'bool'
        WHEN double_value IS NOT NULL THEN 'double'
        ELSE 'none'
    END AS value_type
    FROM firsts
)
SELECT
    attribute_level, key AS attribute_key, value_type, count(*) AS entry_count,
    CASE value_type
        WHEN 'int' THEN count(DISTINCT int_value)
        WHEN 'string' THEN count(DISTINCT string_value)
        WHEN 'bool' THEN count(DISTINCT bool_value)
        ELSE count(DISTINCT double_value)
    END AS distinct_values,
    count(DISTINCT service_name) AS service_count,
    if(value_type = 'string', max(length(string_value)), NULL)::INT AS max_length
FROM typed GROUP BY 1, 2, 3
