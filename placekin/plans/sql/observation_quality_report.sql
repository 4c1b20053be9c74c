WITH judged AS (
    SELECT * REPLACE (coalesce(indicator_id, '') AS indicator_id),
        CASE
            WHEN (indicator_id <> '' AND locale <> '' AND interval_id <> '' AND dimension_id <> '') IS NOT TRUE
                THEN 'key'
            WHEN value IS NULL THEN 'null'
            WHEN NOT isfinite(value) THEN 'infinite'
            WHEN locale = 'US' THEN 'national'
            ELSE 'scored'
        END AS outcome
    FROM observations
), copies AS (
    SELECT *, outcome = 'scored' AND row_number() OVER cell = 1 AS leads_cell,
        count(*) OVER cell > 1 AS repeated, min(value) OVER cell <> max(value) OVER cell AS conflicting
    FROM judged
    WINDOW cell AS (PARTITION BY indicator_id, locale, interval_id, dimension_id, outcome)
)
SELECT indicator_id, count(*) AS n_rows,
    count(*) FILTER (outcome = 'key') AS n_missing_key,
    count(*) FILTER (outcome = 'null') AS n_null_value,
    count(*) FILTER (outcome = 'infinite') AS n_not_finite,
    count(*) FILTER (outcome = 'national') AS n_national,
    count(*) FILTER (outcome = 'scored') AS n_scored,
    count(*) FILTER (leads_cell) AS n_cells,
    count(*) FILTER (leads_cell AND repeated) AS n_repeated_cells,
    count(*) FILTER (leads_cell AND conflicting) AS n_conflicting_cells,
    count(DISTINCT file_id) AS n_files
FROM copies
GROUP BY indicator_id
