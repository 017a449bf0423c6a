-- uses: span_pairs
WITH components(suffix, le, bound_ns) AS (
    VALUES ('_total', '', NULL), ('_failed_total', '', NULL), ('_milliseconds_count', '', NULL),
        ('_milliseconds_sum', '', NULL), ('_milliseconds_bucket', '+Inf', NULL)
    UNION ALL
    SELECT '_milliseconds_bucket', le, le::DECIMAL * 1000000
    FROM unnest(['0.1', '1', '2', '6', '10', '100', '250']) AS bounds(le)
), minutes AS (
    SELECT
        'service_graph_request' || suffix || '{' || array_to_string([
            p[1] || '="' || replace(replace(replace(p[2], '\', '\\'), '"', '\"'), chr(10), '\n') || '"'
            FOR p IN [
                ['call_type', call_type], ['callee', child.service_name], ['caller', parent.service_name], ['le', le]
            ]
            IF p[2] <> ''
        ], ',') || '}' AS series_key,
        (child.start_ns - (child.start_ns % 60000000000 + 60000000000) % 60000000000) // 1000000 + 60000
            AS timestamp_ms,
        sum(CASE suffix
            WHEN '_failed_total' THEN (2 IN (parent.status_code, child.status_code))::INT
            WHEN '_milliseconds_sum' THEN greatest(child.duration, 0) / 1e6
            ELSE coalesce(child.duration <= bound_ns, true)::INT
        END) AS amount
    FROM (SELECT *, unnest((SELECT list(components) FROM components), recursive := true) FROM span_pairs WHERE is_call)
    GROUP BY ALL
)
SELECT series_key, timestamp_ms, sum(amount) OVER (PARTITION BY series_key ORDER BY timestamp_ms) AS sample_value
FROM minutes
