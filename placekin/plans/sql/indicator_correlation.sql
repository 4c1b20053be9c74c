WITH cells AS (
    SELECT *, split_part(indicator_id, ':', 1) AS dataset FROM {{zscore}} WHERE NOT flat
)
SELECT a.indicator_id, b.indicator_id AS comp_indicator_id, a.locale_class, count(*) AS n_cells,
    CASE
        WHEN least(stddev_samp(a.zscore), stddev_samp(b.zscore)) <= 1e-9 THEN 'NaN'::DOUBLE
        ELSE corr(a.zscore, b.zscore)
    END AS correlation
FROM cells a JOIN cells b USING (dataset, locale, interval_id, dimension_id)
WHERE a.indicator_id < b.indicator_id
GROUP BY ALL
HAVING count(*) >= 5
