WITH listed AS (
    SELECT *, list(comp_locale) OVER (PARTITION BY indicator_id, locale) AS peers FROM {{nearest_peers}}
)
SELECT a.indicator_id, a.locale, a.comp_locale, a.peer_rank, b.peer_rank AS reverse_rank, a.weighted_distance,
    len(list_intersect(a.peers, b.peers)) AS n_common_peers
FROM listed a
JOIN listed b ON a.indicator_id = b.indicator_id AND a.locale = b.comp_locale AND a.comp_locale = b.locale
WHERE a.locale < a.comp_locale
