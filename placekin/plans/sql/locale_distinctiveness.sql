WITH places AS (
    SELECT indicator_id, locale, regexp_replace(locale, '(:[^:]+):[^:]+', '\1', 'g') AS locale_class,
        count(*) AS n_peers, min(weighted_distance) AS nearest_score, median(weighted_distance) AS median_score,
        avg(weighted_distance) AS mean_score
    FROM {{ranked_peers}}
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY indicator_id, locale_class ORDER BY round(mean_score, 9), locale))::INTEGER
        AS typical_rank
FROM places
