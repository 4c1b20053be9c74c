-- The distance in every shared interval, from a table of z-scores named standardised.
WITH present AS (
    SELECT DISTINCT indicator_id, locale_class, locale, interval_id FROM standardised
), shared AS (
    SELECT indicator_id, a.locale, b.locale AS comp_locale, interval_id
    FROM present a JOIN present b USING (indicator_id, locale_class, interval_id)
)
SELECT locale, comp_locale, sqrt(coalesce(sum((x - y) * (x - y)), 0)) AS distance, interval_id, indicator_id,
    count(x) AS n_dimensions
FROM shared LEFT JOIN {{matched_cells}} USING (indicator_id, locale, comp_locale, interval_id)
GROUP BY ALL
