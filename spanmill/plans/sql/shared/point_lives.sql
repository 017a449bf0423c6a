-- uses: distinct_points
SELECT *, max(if(gap <= 300000, NULL, timestamp_ms)) OVER (PARTITION BY source ORDER BY timestamp_ms) AS life_start_ms
FROM (
    SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY source ORDER BY timestamp_ms) AS gap
    FROM distinct_points
)
