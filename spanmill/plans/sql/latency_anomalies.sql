-- uses: requests
WITH training AS (
    SELECT service_name, span_name, list(duration ORDER BY duration) AS durations, (count(*) + 1) // 2 AS middle
    FROM requests WHERE arrival_ts < '2024-01-02' GROUP BY ALL HAVING count(*) >= 5
), baselines AS (
    SELECT service_name, span_name, median_ns,
        greatest(list_sort([abs(d - median_ns) FOR d IN durations])[middle], 1000)::BIGINT AS spread_ns
    FROM (SELECT *, durations[middle]::BIGINT AS median_ns FROM training)
)
SELECT DISTINCT record_id, service_name, span_name, duration::BIGINT AS duration_ns, median_ns, spread_ns,
    (duration - median_ns) / spread_ns AS score
FROM requests JOIN baselines USING (service_name, span_name)
WHERE arrival_ts >= '2024-01-02' AND duration - median_ns > 6 * spread_ns
