WITH weighted AS (
    SELECT indicator_id, locale, comp_locale,
        row_number() OVER (PARTITION BY indicator_id, locale ORDER BY round(weighted_distance, 9), comp_locale)
            AS weighted_rank
    FROM {{locale_similarity_row_weighted}}
    WHERE locale <> comp_locale AND NOT isnan(weighted_distance)
    QUALIFY weighted_rank <= 10
)
SELECT indicator_id, count(DISTINCT locale) AS n_locales,
    count(*) FILTER (weighted_rank = 1 AND peer_rank = 1) AS n_same_nearest, count(peer_rank) / count(*) AS kept_share
FROM weighted LEFT JOIN {{nearest_peers}} USING (indicator_id, locale, comp_locale)
GROUP BY indicator_id
