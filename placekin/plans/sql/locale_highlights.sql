WITH profiles AS {{locale_profiles}}, gaps AS (
    SELECT own.locale, own.indicator_id, own.mean_zscore, count(*) AS n_peers, avg(other.mean_zscore) AS peer_zscore,
        own.mean_zscore - avg(other.mean_zscore) AS gap
    FROM profiles own
    JOIN {{overall_locale_similarity}} peers ON peers.locale = own.locale AND peer_rank <= 10
    JOIN profiles other ON other.locale = peers.comp_locale AND other.indicator_id = own.indicator_id
    GROUP BY own.locale, own.indicator_id, own.mean_zscore
)
SELECT locale, indicator_id,
    (row_number() OVER (PARTITION BY locale ORDER BY round(abs(gap), 9) DESC, indicator_id))::INTEGER AS highlight_rank,
    mean_zscore, n_peers, peer_zscore, gap
FROM gaps
QUALIFY highlight_rank <= 5
