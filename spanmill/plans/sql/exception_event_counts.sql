-- uses: event_rows
SELECT time_bucket(INTERVAL 15 SECOND, arrival_ts) AS window_start, service_name, span_name, span_kind, http_method,
    http_status_code, exception_type, exception_message, count(*) AS event_count
FROM event_rows WHERE duration IS NOT NULL GROUP BY ALL
