SELECT indicator_id, locale, dimension_id, locale_class,
    list(interval_id ORDER BY interval_id) AS intervals, list(zscore ORDER BY interval_id) AS zscores
FROM {{zscore}}
GROUP BY ALL
