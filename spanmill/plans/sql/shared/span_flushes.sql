-- uses: span_lives
WITH series AS (
    SELECT service_name, span_name, span_kind, http_method, http_status_code, life_start,
        generate_series(
            min(window_start), least(max(last_active) + INTERVAL 5 MINUTE, max(horizon)), INTERVAL 15 SECOND
        ) AS flushed
    FROM span_lives GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT
    service_name, span_name, span_kind, http_method, http_status_code, window_start + INTERVAL 15 SECOND AS flush_ts,
    life_start,
    (sum(count(duration)) OVER so_far)::BIGINT AS calls,
    (sum(sum(greatest(duration, 0))) OVER so_far)::BIGINT AS duration_ns,
    (sum(count(*) FILTER (bucket_index = 0)) OVER so_far)::BIGINT AS bucket_0,
    (sum(count(*) FILTER (bucket_index = 1)) OVER so_far)::BIGINT AS bucket_1,
    (sum(count(*) FILTER (bucket_index = 2)) OVER so_far)::BIGINT AS bucket_2,
    (sum(count(*) FILTER (bucket_index = 3)) OVER so_far)::BIGINT AS bucket_3,
    (sum(count(*) FILTER (bucket_index = 4)) OVER so_far)::BIGINT AS bucket_4,
    (sum(count(*) FILTER (bucket_index = 5)) OVER so_far)::BIGINT AS bucket_5,
    (sum(count(*) FILTER (bucket_index = 6)) OVER so_far)::BIGINT AS bucket_6,
    (sum(count(*) FILTER (bucket_index = 7)) OVER so_far)::BIGINT AS bucket_7
FROM (SELECT * EXCLUDE (flushed), unnest(flushed) AS window_start FROM series)
LEFT JOIN span_lives USING (service_name, span_name, span_kind, http_method, http_status_code, life_start, window_start)
GROUP BY service_name, span_name, span_kind, http_method, http_status_code, life_start, window_start
WINDOW so_far AS (
    PARTITION BY service_name, span_name, span_kind, http_method, http_status_code, life_start ORDER BY window_start
)
