-- uses: requests
WITH job AS (
    SELECT service_name, time_bucket(INTERVAL 15 SECOND, arrival_ts) AS window_start, http_status AS status,
        count(*) AS n, sum(duration)::BIGINT AS ns
    FROM requests GROUP BY ALL
), connector AS (
    SELECT service_name, time_bucket(INTERVAL 15 SECOND, arrival_ts) AS window_start, http_status_code AS status,
        count(*) AS n, sum(greatest(duration, 0))::BIGINT AS ns
    FROM requests GROUP BY ALL
)
SELECT
    service_name, window_start, status, coalesce(job.n, 0) AS job_count, coalesce(job.ns, 0) AS job_ns,
    coalesce(connector.n, 0) AS connector_count, coalesce(connector.ns, 0) AS connector_ns,
    CASE
        WHEN connector.n IS NULL THEN 'job_only'
        WHEN job.n IS NULL THEN 'connector_only'
        WHEN job.n <> connector.n THEN 'count_differs'
        WHEN job.ns <> connector.ns THEN 'duration_differs'
        ELSE 'equal'
    END AS verdict
FROM job FULL JOIN connector USING (service_name, window_start, status)
