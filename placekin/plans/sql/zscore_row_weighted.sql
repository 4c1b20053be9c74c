WITH weighted AS (
    SELECT *, count(*) OVER (PARTITION BY indicator_id, locale) AS weight FROM {{local_cells}}
), stats AS (
    SELECT indicator_id, interval_id, dimension_id,
        avg(value) AS mean, stddev_samp(value) AS deviation, min(value) = max(value) AS flat
    FROM (SELECT *, unnest(range(weight)) AS copy_no FROM weighted)
    GROUP BY ALL
)
SELECT indicator_id, locale, interval_id, dimension_id, value, weight,
    CASE WHEN flat THEN value ELSE (value - mean) / deviation END AS zscore
FROM weighted JOIN stats USING (indicator_id, interval_id, dimension_id)
