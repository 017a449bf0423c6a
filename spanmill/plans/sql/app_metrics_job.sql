-- uses: point_components
WITH totals AS (
    SELECT *, if(
        is_delta, sum(amount) OVER (PARTITION BY source, suffix, le, life_start_ms ORDER BY timestamp_ms), amount
    ) AS total
    FROM point_components
), components AS (
    SELECT DISTINCT source, coalesce(le, '') AS bound, service_name, instance_id, attributes FROM point_components
), offered AS (
    SELECT source, bound, regexp_replace(pair.name, '[^A-Za-z0-9_]', '_', 'g') AS label_name,
        string_agg(pair.value, ';' ORDER BY pair.name) AS text, 0 AS precedence
    FROM (SELECT *, unnest(attributes) AS pair FROM components) GROUP BY 1, 2, 3
    UNION ALL SELECT source, bound, 'job', service_name, 1 FROM components
    UNION ALL SELECT source, bound, 'instance', instance_id, 1 FROM components
    UNION ALL SELECT source, bound, 'le', bound, 1 FROM components WHERE bound <> ''
), written AS (
    SELECT source, bound, string_agg(
        label_name || '="' || replace(replace(replace(text, '\', '\\'), '"', '\"'), chr(10), '\n') || '"',
        ',' ORDER BY label_name
    ) FILTER (label_name <> '' AND text <> '') AS label_text
    FROM (SELECT source, bound, label_name, arg_max(text, precedence) AS text FROM offered GROUP BY ALL)
    GROUP BY ALL
)
SELECT store_name || suffix || '{' || coalesce(label_text, '') || '}' AS series_key, timestamp_ms,
    max(total) AS sample_value
FROM totals JOIN written ON written.source = totals.source AND bound = coalesce(le, '')
GROUP BY ALL
