SELECT *,
    CASE
        WHEN min(value) OVER places = max(value) OVER places THEN value
        ELSE (value - avg(value) OVER places) / stddev_samp(value) OVER places
    END AS zscore,
    min(value) OVER places = max(value) OVER places AS flat
FROM {{local_cells}}
WINDOW places AS (PARTITION BY indicator_id, interval_id, dimension_id)
