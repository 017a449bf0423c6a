-- uses: point_lives
SELECT *, '' AS suffix, NULL AS le, point_value AS amount FROM point_lives WHERE metric_type <> 'histogram'
UNION ALL
SELECT *, '_count', NULL, list_sum(counts) FROM point_lives WHERE metric_type = 'histogram'
UNION ALL
SELECT *, '_sum', NULL, coalesce(point_value, 0) FROM point_lives WHERE metric_type = 'histogram'
UNION ALL
SELECT * EXCLUDE (i), '_bucket', coalesce(bound_texts[i], '+Inf'), list_sum(counts[:i])
FROM (SELECT *, generate_subscripts(counts, 1) AS i FROM point_lives)
