-- The cells that two places of one kind both have, from a table of z-scores named standardised.
SELECT indicator_id, a.locale, b.locale AS comp_locale, interval_id, dimension_id, a.zscore AS x, b.zscore AS y
FROM standardised a JOIN standardised b USING (indicator_id, locale_class, interval_id, dimension_id)
