-- The score of every ordered pair, from a table of z-scores named standardised.
WITH levels AS (
    SELECT indicator_id, locale, comp_locale, avg(distance) AS mean_distance,
        list(interval_id ORDER BY interval_id) AS compared_intervals
    FROM {{pair_distances}}
    GROUP BY ALL
), trends AS (
    SELECT indicator_id, locale, comp_locale, 1 - avg(correlation) / 2 AS adjusted_correlation,
        list(dimension_id ORDER BY dimension_id) AS compared_dimensions
    FROM {{pair_correlations}}
    GROUP BY ALL
)
SELECT locale, comp_locale, adjusted_correlation, compared_intervals, compared_dimensions,
    adjusted_correlation * mean_distance AS weighted_distance, indicator_id
FROM levels JOIN trends USING (indicator_id, locale, comp_locale)
