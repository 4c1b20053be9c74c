WITH standardised AS {{zscore}}, levels AS (
    SELECT indicator_id, locale, comp_locale, avg(distance) AS mean_distance,
        list(interval_id ORDER BY interval_id) AS compared_intervals
    FROM {{pair_distances}}
    WHERE n_dimensions > 0
    GROUP BY ALL
)
SELECT locale, comp_locale, adjusted_correlation, levels.compared_intervals, compared_dimensions,
    adjusted_correlation * mean_distance AS weighted_distance, indicator_id
FROM levels JOIN {{pair_scores}} USING (indicator_id, locale, comp_locale)
