WITH lists AS (
    SELECT indicator_id, peers.locale, list(comp_locale ORDER BY peer_rank) AS peer_locales,
        list(coalesce(locale_name, comp_locale) ORDER BY peer_rank) AS peer_names,
        list(weighted_distance ORDER BY peer_rank) AS peer_scores
    FROM {{nearest_peers}} peers LEFT JOIN locales ON locales.locale = comp_locale
    GROUP BY ALL
)
SELECT indicator_id, locale, coalesce(locale_name, locale) AS locale_name, coalesce(peer_locales, []) AS peer_locales,
    coalesce(peer_names, []) AS peer_names, coalesce(peer_scores, []) AS peer_scores
FROM (SELECT DISTINCT indicator_id, locale FROM {{local_cells}})
LEFT JOIN lists USING (indicator_id, locale)
LEFT JOIN locales USING (locale)
