-- uses: timed_spans
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, arrival_ts) AS window_start FROM timed_spans
), active AS (
    SELECT service_name, window_start,
        window_start <= lag(window_start) OVER (PARTITION BY service_name ORDER BY window_start) + INTERVAL 5 MINUTE
            AS continues
    FROM (SELECT DISTINCT service_name, window_start FROM windowed)
), lives AS (
    SELECT *,
        max(if(continues, NULL, window_start)) OVER (PARTITION BY service_name ORDER BY window_start) AS life_start
    FROM active
)
SELECT *, max(window_start) OVER (PARTITION BY service_name, life_start) AS last_active,
    max(window_start) OVER () AS horizon
FROM windowed JOIN lives USING (service_name, window_start)
