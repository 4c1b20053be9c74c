-- The correlation in every shared dimension, from a table of z-scores named standardised.
WITH present AS (
    SELECT DISTINCT indicator_id, locale_class, locale, dimension_id FROM standardised
), shared AS (
    SELECT indicator_id, a.locale, b.locale AS comp_locale, dimension_id
    FROM present a JOIN present b USING (indicator_id, locale_class, dimension_id)
)
SELECT locale, comp_locale, dimension_id,
    CASE
        WHEN count(x) < 5 THEN 0
        WHEN least(stddev_samp(x), stddev_samp(y)) <= 1e-9 THEN 'NaN'::DOUBLE
        ELSE corr(x, y)
    END AS correlation,
    indicator_id, count(x) AS n_intervals
FROM shared LEFT JOIN {{matched_cells}} USING (indicator_id, locale, comp_locale, dimension_id)
GROUP BY ALL
