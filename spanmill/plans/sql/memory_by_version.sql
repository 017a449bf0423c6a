-- uses: finite_samples
WITH labelled AS (
    SELECT *, coalesce(tags['job'], '') AS job, coalesce(tags['instance'], '') AS instance FROM finite_samples
), versioned AS (
    SELECT m.*, coalesce(i.tags['service_version'], '') AS service_version
    FROM (SELECT * FROM labelled WHERE metric_name = 'process_memory_bytes') m
    LEFT JOIN (SELECT * FROM labelled WHERE metric_name = 'target_info') i
        ON i.job = m.job AND i.instance = m.instance
        AND i.timestamp_ms <= m.timestamp_ms AND i.timestamp_ms > m.timestamp_ms - 300000
    QUALIFY row_number() OVER (
        PARTITION BY m.series_key, m.timestamp_ms ORDER BY i.timestamp_ms DESC, service_version DESC
    ) = 1
)
SELECT job, service_version, count(*) AS sample_count, count(DISTINCT instance) AS instance_count,
    avg(sample_value) AS mean_bytes, max(sample_value) AS max_bytes
FROM versioned GROUP BY ALL
