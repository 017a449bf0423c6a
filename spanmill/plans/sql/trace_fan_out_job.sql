-- uses: span_rows
SELECT service_name, span_kind, count(*) AS exported_spans, count(duration) AS metered_calls,
    sum(greatest(duration, 0))::BIGINT AS metered_duration_ns
FROM span_rows GROUP BY ALL
