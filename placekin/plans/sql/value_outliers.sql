WITH centred AS (
    SELECT *, median(value) OVER field AS median_value, count(*) OVER field AS size
    FROM {{local_cells}}
    WINDOW field AS (PARTITION BY indicator_id, locale_class, interval_id, dimension_id)
), spread AS (
    SELECT *, median(abs(value - median_value)) OVER field AS mad
    FROM centred
    WINDOW field AS (PARTITION BY indicator_id, locale_class, interval_id, dimension_id)
)
SELECT indicator_id, locale, interval_id, dimension_id, value, median_value, mad,
    0.6745 * (value - median_value) / mad AS robust_z
FROM spread
WHERE size >= 5 AND mad > 1e-9 AND abs(robust_z) > 3.5
