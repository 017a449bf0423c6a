-- uses: message_points
SELECT
    request_id, point_position, service_name, instance_id, metric_name, unit, metric_type, is_delta, is_monotonic,
    coalesce(array_to_string([p.name || '=' || p.value FOR p IN attributes], ','), '') AS attribute_text,
    start_ns, time_ns, point_value, len(counts)::INT AS bucket_count, list_sum(counts)::BIGINT AS observation_count
FROM message_points WHERE fault IS NULL
