-- uses: span_rows
SELECT *, coalesce(texts[1], '') AS exception_type, coalesce(texts[2], '') AS exception_message
FROM (
    SELECT *, [coalesce(v.int_value::VARCHAR, v.string_value, v.bool_value::VARCHAR) FOR v IN [
        [a.value FOR a IN event.attributes IF a.key = 'exception.type'][1],
        [a.value FOR a IN event.attributes IF a.key = 'exception.message'][1]
    ]] AS texts
    FROM (SELECT *, unnest(span_events) AS event FROM span_rows)
    WHERE event IS NOT NULL
)
