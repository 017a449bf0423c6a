-- uses: event_rows
SELECT exception_type, exception_message, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM event_rows WHERE event.name = 'exception'
GROUP BY 1, 2
QUALIFY 50 * count_estimate >= total_events
