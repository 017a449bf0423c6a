-- uses: point_lives
SELECT
    request_id, point_position, service_name, instance_id, metric_name, timestamp_ms, life_start_ms,
    point_value AS delta_value,
    sum(point_value) OVER (PARTITION BY source, life_start_ms ORDER BY timestamp_ms) AS running_total
FROM point_lives WHERE metric_type = 'sum' AND is_delta
