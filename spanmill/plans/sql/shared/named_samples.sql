WITH labelled AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrival_ts)) AS arrival_ts), list_sort([
        p FOR p, i IN coalesce(labels, [])
        IF list_position([q.name FOR q IN labels], p.name) = i AND p.name <> '' AND p.value <> ''
    ]) AS label_set
    FROM metric_samples
    WHERE metric_name <> ''
)
SELECT
    *,
    map_from_entries(label_set) AS tags,
    make_timestamp(timestamp_ms * 1000) AS sample_ts,
    metric_name || '{' || coalesce(array_to_string([
        p.name || '="' || replace(replace(replace(p.value, '\', '\\'), '"', '\"'), chr(10), '\n') || '"'
        FOR p IN label_set
    ], ','), '') || '}' AS series_key
FROM labelled
