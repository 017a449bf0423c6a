-- uses: span_lives
SELECT
    service_name, life_start, last_active,
    if(last_active + INTERVAL 315 SECOND <= horizon, last_active + INTERVAL 315 SECOND, NULL) AS expired_ts,
    count(DISTINCT window_start) AS active_windows, count(*) AS span_count,
    count(DISTINCT (span_name, span_kind, http_method, http_status_code)) AS series_count
FROM span_lives GROUP BY ALL
