-- uses: sample_steps
WITH added AS (
    SELECT coalesce(tags['job'], '') AS job, time_bucket(INTERVAL 5 MINUTE, sample_ts) AS window_start,
        try_cast(ltrim(tags['le'], '+') AS DOUBLE) AS le, sum(increase) AS own
    FROM sample_steps
    WHERE metric_name = 'duration_milliseconds_bucket' AND increase IS NOT NULL
        AND regexp_full_match(tags['le'], '[0-9]+(\.[0-9]+)?|\+Inf') AND le > 0
    GROUP BY ALL
), histograms AS (
    SELECT job, window_start, max(total) AS observations, list(le ORDER BY le) AS bounds,
        list(total ORDER BY le) AS totals
    FROM (SELECT *, max(own) OVER (PARTITION BY job, window_start ORDER BY le) AS total FROM added)
    GROUP BY ALL HAVING isinf(max(le))
), located AS (
    SELECT *, list_position([100 * t >= q * observations FOR t IN totals], true) AS i,
        coalesce(bounds[i - 1], 0) AS low, coalesce(totals[i - 1], 0) AS below
    FROM (SELECT *, unnest([50, 95]) AS q FROM histograms)
), estimates AS (
    SELECT *, CASE
        WHEN observations <= 0 OR len(bounds) = 1 THEN NULL
        WHEN isinf(bounds[i]) THEN low
        ELSE low + (bounds[i] - low) * (q * observations / 100 - below) / (totals[i] - below)
    END AS estimate
    FROM located
)
SELECT job, window_start, observations, max(estimate) FILTER (q = 50) AS p50_ms, max(estimate) FILTER (q = 95) AS p95_ms
FROM estimates GROUP BY ALL
