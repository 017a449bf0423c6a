-- uses: requests
WITH holding AS (
    SELECT service_name, date_trunc('minute', arrival_ts) + to_minutes(ahead) AS step, avg(is_error::INT) AS ratio
    FROM (SELECT *, unnest(range(1, 6)) AS ahead FROM requests)
    GROUP BY 1, 2 HAVING 20 * count(*) FILTER (is_error) > count(*)
), runs AS (
    SELECT *, step - to_minutes(row_number() OVER (PARTITION BY service_name ORDER BY step)) AS run FROM holding
)
SELECT service_name, min(step) AS pending_ts, min(step) + INTERVAL 2 MINUTE AS firing_ts,
    max(step) + INTERVAL 1 MINUTE AS resolved_ts, max(ratio) AS peak_ratio
FROM runs GROUP BY service_name, run HAVING count(*) >= 3
