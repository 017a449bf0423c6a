-- uses: message_points
WITH used AS (
    SELECT service_name, 'metric' AS name_kind, metric_name AS original_name, if(is_monotonic, '_total', '') AS suffix
    FROM message_points WHERE fault IS NULL
    UNION ALL
    SELECT service_name, 'label', unnest([p.name FOR p IN attributes]), '' FROM message_points WHERE fault IS NULL
)
SELECT *, count(*) OVER (PARTITION BY name_kind, translated_name) > 1 AS collides
FROM (
    SELECT
        name_kind, original_name, regexp_replace(original_name, '[^A-Za-z0-9_]', '_', 'g') || suffix AS translated_name,
        count(*) AS point_count, count(DISTINCT service_name) AS service_count
    FROM used GROUP BY ALL
)
