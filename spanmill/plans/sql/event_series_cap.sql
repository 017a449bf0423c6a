-- uses: event_rows
SELECT
    service_name, is_overflow, if(is_overflow, '', exception_type) AS exception_type,
    if(is_overflow, '', exception_message) AS exception_message, count(*) AS series_count, sum(n)::BIGINT AS event_count
FROM (
    SELECT service_name, exception_type, exception_message, count(*) AS n,
        row_number() OVER (PARTITION BY service_name ORDER BY min(arrival_ts), exception_type, exception_message) > 10
            AS is_overflow
    FROM event_rows GROUP BY 1, 2, 3
)
GROUP BY ALL
