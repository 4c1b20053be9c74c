WITH standardised AS {{zscore}}, gaps AS (
    SELECT indicator_id, locale, comp_locale, dimension_id, count(*) AS n_intervals, avg(x - y) AS mean_gap,
        sum((x - y) * (x - y)) AS squared_gap
    FROM {{nearest_peers}} JOIN {{matched_cells}} USING (indicator_id, locale, comp_locale)
    WHERE peer_rank = 1
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(squared_gap) OVER pair >= 1e-12 THEN squared_gap / sum(squared_gap) OVER pair END AS gap_share
FROM gaps
WINDOW pair AS (PARTITION BY indicator_id, locale)
