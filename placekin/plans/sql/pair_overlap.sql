WITH standardised AS {{zscore}}, sizes AS (
    SELECT indicator_id, locale, count(*) AS size FROM standardised GROUP BY ALL
), counts AS (
    SELECT indicator_id, locale, comp_locale, count(interval_id) AS n_intervals, count(dimension_id) AS n_dimensions,
        coalesce(sum(shared.n_dimensions), 0)::BIGINT AS n_cells,
        count(*) FILTER (shared.n_dimensions = 0) AS n_empty_intervals,
        count(*) FILTER (shared.n_intervals < 5) AS n_short_dimensions
    FROM ({{pair_distances}} UNION ALL BY NAME {{pair_correlations}}) shared
    WHERE locale < comp_locale
    GROUP BY indicator_id, locale, comp_locale
)
SELECT counts.*, n_cells / (a.size + b.size - n_cells) AS cell_share, n_intervals > 0 AND n_dimensions > 0 AS scored
FROM counts
JOIN sizes a ON a.indicator_id = counts.indicator_id AND a.locale = counts.locale
JOIN sizes b ON b.indicator_id = counts.indicator_id AND b.locale = counts.comp_locale
