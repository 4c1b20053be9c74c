WITH pairs AS (
    SELECT locale, comp_locale, count(*) AS n_indicators, avg(weighted_distance) AS mean_score,
        first(indicator_id ORDER BY round(weighted_distance, 9), indicator_id) AS closest_indicator,
        first(indicator_id ORDER BY round(weighted_distance, 9) DESC, indicator_id) AS farthest_indicator
    FROM {{ranked_peers}}
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY locale ORDER BY round(mean_score, 9), comp_locale))::INTEGER AS peer_rank
FROM pairs
