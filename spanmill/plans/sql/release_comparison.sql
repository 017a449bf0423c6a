-- uses: requests
WITH versioned AS (
    SELECT *, coalesce(v.int_value::VARCHAR, v.string_value, v.bool_value::VARCHAR) AS service_version
    FROM (SELECT *, [a.value FOR a IN resource_attributes IF a.key = 'service.version'][1] AS v FROM requests)
), releases AS (
    SELECT
        service_name, span_name, service_version, count(*) AS request_count,
        avg((status_code = 2)::INT) AS failed_ratio,
        list(duration ORDER BY duration)[(95 * count(*) + 99) // 100]::BIGINT AS p95_ns, min(arrival_ts) AS first_seen
    FROM versioned WHERE service_version IS NOT NULL GROUP BY 1, 2, 3
)
SELECT
    * EXCLUDE (first_seen),
    lag(service_version) OVER in_order AS previous_version,
    lag(failed_ratio) OVER in_order AS previous_failed_ratio,
    CASE WHEN lag(p95_ns) OVER in_order > 0 THEN p95_ns / lag(p95_ns) OVER in_order END AS p95_ratio
FROM releases
WINDOW in_order AS (PARTITION BY service_name, span_name ORDER BY first_seen, service_version)
