SELECT indicator_id, locale, comp_locale, mean_distance, mean_correlation, adjusted_correlation,
    adjusted_correlation * mean_distance AS weighted_distance
FROM {{mean_distance}} JOIN {{mean_correlation}} USING (indicator_id, locale, comp_locale)
