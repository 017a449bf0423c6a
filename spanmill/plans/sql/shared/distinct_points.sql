-- uses: message_points
SELECT
    *,
    dense_rank() OVER (
        ORDER BY service_name, instance_id, metric_name, metric_type, is_delta, is_monotonic, bounds, attributes
    ) AS source,
    (time_ns - (time_ns % 1000000 + 1000000) % 1000000) // 1000000 AS timestamp_ms,
    regexp_replace(metric_name, '[^A-Za-z0-9_]', '_', 'g') || if(is_monotonic, '_total', '') AS store_name
FROM message_points
WHERE fault IS NULL
QUALIFY row_number() OVER (
    PARTITION BY service_name, instance_id, metric_name, metric_type, is_delta, is_monotonic, bounds, attributes,
        timestamp_ms
    ORDER BY request_id DESC, point_position DESC
) = 1
