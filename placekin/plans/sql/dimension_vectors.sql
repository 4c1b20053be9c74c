SELECT indicator_id, locale, interval_id, locale_class,
    list(dimension_id ORDER BY dimension_id) AS dimensions, list(zscore ORDER BY dimension_id) AS zscores
FROM {{zscore}}
GROUP BY ALL
