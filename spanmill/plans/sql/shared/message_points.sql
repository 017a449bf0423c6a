-- uses: message_metrics
WITH listed AS (
    SELECT * EXCLUDE (body, points), unnest(points) AS point, generate_subscripts(points, 1) AS point_number
    FROM (SELECT *, json_extract(body, '$.dataPoints[*]') AS points FROM message_metrics)
), typed AS (
    SELECT
        * EXCLUDE (point),
        (row_number() OVER (PARTITION BY request_id ORDER BY entry_number, metric_number, point_number) - 1)::INT
            AS point_position,
        [{
            'name': a ->> 'key',
            'value': coalesce(a ->> '$.value.intValue', a ->> '$.value.stringValue', a ->> '$.value.boolValue')
        } FOR a IN json_extract(point, '$.attributes[*]') IF (a ->> 'key') IS NOT NULL] AS pairs,
        try_cast(regexp_extract(point ->> 'startTimeUnixNano', '^-?[0-9]+$') AS BIGINT) AS start_ns,
        try_cast(regexp_extract(point ->> 'timeUnixNano', '^-?[0-9]+$') AS BIGINT) AS time_ns,
        CASE WHEN metric_type = 'histogram' THEN try_cast(point ->> 'sum' AS DOUBLE) ELSE coalesce(
            try_cast(regexp_extract(point ->> 'asInt', '^-?[0-9]+$') AS BIGINT),
            try_cast(point ->> 'asDouble' AS DOUBLE)
        ) END AS number,
        CASE WHEN metric_type = 'histogram' THEN [
            try_cast(b AS DOUBLE) FOR b IN json_extract_string(point, '$.explicitBounds[*]') IF b IS NOT NULL
        ] END AS bounds,
        CASE WHEN metric_type = 'histogram' THEN [
            try_cast(regexp_extract(c, '^-?[0-9]+$') AS BIGINT)
            FOR c IN json_extract_string(point, '$.bucketCounts[*]') IF c IS NOT NULL
        ] END AS counts
    FROM listed
    WHERE json_type(point) = 'OBJECT'
)
SELECT
    *,
    list_sort([p FOR p, i IN pairs IF list_position([q.name FOR q IN pairs], p.name) = i AND p.value <> ''])
        AS attributes,
    CASE WHEN isfinite(number) THEN number END AS point_value,
    [rtrim(rtrim(try_cast(b::VARCHAR AS DECIMAL(38, 18))::VARCHAR, '0'), '.') FOR b IN bounds] AS bound_texts,
    CASE
        WHEN metric_name = '' THEN 'no_name'
        WHEN time_ns IS NULL THEN 'bad_time'
        WHEN metric_type <> 'histogram' THEN if(point_value IS NULL, 'bad_value', NULL)
        WHEN len(counts) <> len(bounds) + 1 OR list_count(counts) < len(counts)
            OR len([b FOR b, i IN bounds IF isfinite(b) AND (i = 1 OR b > bounds[i - 1])]) < len(bounds)
            THEN 'bad_buckets'
    END AS fault
FROM typed
