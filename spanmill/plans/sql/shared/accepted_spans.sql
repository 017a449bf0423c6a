-- uses: message_spans
SELECT
    *,
    end_ns::HUGEINT - start_ns AS duration,
    coalesce(
        try_cast(regexp_extract(response ->> '$.value.intValue', '^-?[0-9]+$') AS BIGINT)::VARCHAR,
        response ->> '$.value.stringValue',
        ''
    ) AS status,
    regexp_full_match(status, '[0-9]+') AND try_cast(status AS DOUBLE) >= 500 AS is_error,
    make_timestamp((end_ns - (end_ns % 1000 + 1000) % 1000) // 1000) AS end_ts
FROM message_spans
WHERE start_ns IS NOT NULL AND end_ns IS NOT NULL AND kind IS NOT NULL
