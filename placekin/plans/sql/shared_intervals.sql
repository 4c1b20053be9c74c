WITH standardised AS {{zscore}}
SELECT indicator_id, locale, comp_locale, dimension_id,
    coalesce(list(interval_id ORDER BY interval_id) FILTER (x IS NOT NULL), []) AS intervals,
    coalesce(list(x ORDER BY interval_id) FILTER (x IS NOT NULL), []) AS zscores,
    coalesce(list(y ORDER BY interval_id) FILTER (x IS NOT NULL), []) AS comp_zscores
FROM {{pair_correlations}}
SEMI JOIN (SELECT * FROM {{nearest_peers}} WHERE peer_rank = 1) USING (indicator_id, locale, comp_locale)
LEFT JOIN {{matched_cells}} USING (indicator_id, locale, comp_locale, dimension_id)
GROUP BY ALL
