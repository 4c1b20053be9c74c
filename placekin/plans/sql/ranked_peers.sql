SELECT indicator_id, locale, comp_locale,
    (row_number() OVER (
        PARTITION BY indicator_id, locale ORDER BY round(weighted_distance, 9), comp_locale
    ))::INTEGER AS peer_rank,
    weighted_distance
FROM {{locale_similarity}}
WHERE locale <> comp_locale AND NOT isnan(weighted_distance)
