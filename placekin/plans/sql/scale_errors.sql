WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY indicator_id, locale, dimension_id) AS series_median
    FROM {{yearly_cells}}
)
SELECT indicator_id, locale, printf('Y1:%04d', obs_year) AS interval_id, dimension_id, value, series_median,
    value / 100 AS suggested_value
FROM centred
WINDOW series AS (PARTITION BY indicator_id, locale, dimension_id)
QUALIFY count(*) OVER series >= 5
    AND median(abs(value - series_median)) OVER series < 0.25 * abs(series_median) - 1e-9
    AND value / series_median BETWEEN 50 AND 200
