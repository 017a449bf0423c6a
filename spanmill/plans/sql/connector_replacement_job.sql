-- uses: accepted_spans, message_calls
WITH dimensioned AS (
    SELECT service_name, span_name, epoch_ms(time_bucket(INTERVAL 15 SECOND, arrival_ts)) + 15000 AS timestamp_ms,
        coalesce(['INTERNAL', 'SERVER', 'CLIENT', 'PRODUCER', 'CONSUMER'][greatest(kind, 0)], 'UNSPECIFIED') AS kind_name,
        [
            coalesce(
                try_cast(regexp_extract(a ->> '$.value.intValue', '^-?[0-9]+$') AS BIGINT)::VARCHAR,
                a ->> '$.value.stringValue',
                nullif(regexp_extract(a ->> '$.value.boolValue', '^(true|false)$'), '')
            )
            FOR a IN [
                [a FOR a IN json_extract(span, '$.attributes[*]') IF (a ->> 'key') = 'http.method'][1],
                [a FOR a IN json_extract(resource, '$.attributes[*]') IF (a ->> 'key') = 'http.method'][1],
                [a FOR a IN json_extract(span, '$.attributes[*]') IF (a ->> 'key') = 'http.status_code'][1],
                [a FOR a IN json_extract(resource, '$.attributes[*]') IF (a ->> 'key') = 'http.status_code'][1]
            ]
        ] AS texts
    FROM accepted_spans
), lives AS (
    SELECT service_name, timestamp_ms, max(opening) OVER (PARTITION BY service_name ORDER BY timestamp_ms) AS life
    FROM (
        SELECT *,
            if(timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY service_name ORDER BY timestamp_ms) <= 300000,
                NULL, timestamp_ms) AS opening
        FROM (SELECT DISTINCT service_name, timestamp_ms FROM dimensioned)
    )
), calls AS (
    SELECT life, timestamp_ms, 1 AS one,
        [['http_method', coalesce(texts[1], texts[2], 'GET')], ['http_status_code', coalesce(texts[3], texts[4], '')],
            ['job', service_name], ['span_kind', kind_name], ['span_name', span_name]] AS pairs,
        least(max(timestamp_ms) OVER (PARTITION BY service_name, life) + 300000, max(timestamp_ms) OVER ()) AS last_ms
    FROM dimensioned JOIN lives USING (service_name, timestamp_ms)
), totals AS (
    SELECT 'calls_total' AS metric_name, pairs, timestamp_ms,
        sum(count(one)) OVER (PARTITION BY pairs, life ORDER BY timestamp_ms) AS total
    FROM (
        SELECT pairs, life, unnest(generate_series(min(timestamp_ms), max(last_ms), 15000)) AS timestamp_ms
        FROM calls GROUP BY pairs, life
    )
    LEFT JOIN calls USING (pairs, life, timestamp_ms)
    GROUP BY pairs, life, timestamp_ms
    UNION ALL
    SELECT 'traces_service_graph_request_total', pairs, timestamp_ms,
        sum(count(*)) OVER (PARTITION BY pairs ORDER BY timestamp_ms)
    FROM (
        SELECT epoch_ms(time_bucket(INTERVAL 15 SECOND, later_arrival_ts)) + 15000 AS timestamp_ms,
            [['client', caller], ['connection_type', if(kind = 5, 'messaging_system', '')], ['server', callee]] AS pairs
        FROM message_calls
    )
    GROUP BY pairs, timestamp_ms
)
SELECT
    metric_name || '{' || coalesce(array_to_string([
        p[1] || '="' || replace(replace(replace(p[2], '\', '\\'), '"', '\"'), chr(10), '\n') || '"'
        FOR p IN pairs IF p[2] <> ''
    ], ','), '') || '}' AS series_key,
    timestamp_ms, total::DOUBLE AS sample_value
FROM totals
