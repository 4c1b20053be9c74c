SELECT indicator_id, locale, comp_locale, avg(correlation) AS mean_correlation,
    1 - avg(correlation) / 2 AS adjusted_correlation, list(dimension_id ORDER BY dimension_id) AS compared_dimensions
FROM {{correlation_by_dimension}}
GROUP BY ALL
