SELECT indicator_id, locale, comp_locale,
    (row_number() OVER (
        PARTITION BY indicator_id, locale
        ORDER BY isnan(weighted_distance), round(weighted_distance, 9) DESC, comp_locale
    ))::INTEGER AS list_position,
    adjusted_correlation, weighted_distance, len(compared_intervals) AS n_intervals
FROM {{locale_similarity}}
