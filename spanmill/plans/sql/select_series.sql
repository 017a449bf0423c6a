-- uses: finite_samples
WITH candidates AS (
    SELECT selector_id, series_key, tags, matchers, start_ms, end_ms
    FROM (SELECT DISTINCT metric_name, series_key, tags FROM finite_samples) s
    JOIN series_selectors r ON r.metric_name IS NULL OR r.metric_name = s.metric_name
), tests AS (
    SELECT selector_id, series_key, m.op, coalesce(tags[m.label], '') AS text, coalesce(m.operand, '') AS operand
    FROM (SELECT *, unnest(matchers) AS m FROM candidates)
    WHERE m IS NOT NULL
), failed AS (
    SELECT * FROM tests
    WHERE CASE op
        WHEN '=' THEN text = operand
        WHEN '!=' THEN text <> operand
        WHEN '=~' THEN try(regexp_full_match(text, operand, 's'))
        WHEN '!~' THEN NOT try(regexp_full_match(text, operand, 's'))
    END IS NOT TRUE
)
SELECT selector_id, series_key, timestamp_ms, sample_value
FROM candidates
ANTI JOIN failed USING (selector_id, series_key)
JOIN finite_samples USING (series_key)
WHERE coalesce(timestamp_ms >= start_ms, true) AND coalesce(timestamp_ms < end_ms, true)
