-- uses: requests
SELECT
    window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY p95_ns DESC, service_name, span_name))::INT AS slow_rank,
    service_name, span_name, request_count, p50_ns, p95_ns, max_ns
FROM (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, arrival_ts) AS window_start, service_name, span_name, count(*) AS request_count,
        list(duration ORDER BY duration)[(count(*) + 1) // 2]::BIGINT AS p50_ns,
        list(duration ORDER BY duration)[(95 * count(*) + 99) // 100]::BIGINT AS p95_ns,
        max(duration)::BIGINT AS max_ns
    FROM requests GROUP BY 1, 2, 3 HAVING count(*) >= 5
)
QUALIFY slow_rank <= 10
