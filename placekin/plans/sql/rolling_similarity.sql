WITH yearly AS (
    SELECT *, try_cast(interval_id[4:] AS INTEGER) AS obs_year
    FROM {{zscore}}
    WHERE regexp_full_match(interval_id, 'Y1:[0-9]{4}')
), standardised AS (
    SELECT yearly.* REPLACE ({'id': yearly.indicator_id, 'end_year': end_year} AS indicator_id)
    FROM yearly
    JOIN (SELECT DISTINCT indicator_id, obs_year AS end_year FROM yearly) periods
        ON periods.indicator_id = yearly.indicator_id AND obs_year BETWEEN end_year - 4 AND end_year
)
SELECT scores.indicator_id.id AS indicator_id, locale, comp_locale, scores.indicator_id.end_year AS end_year,
    len(compared_intervals) AS n_intervals, adjusted_correlation, weighted_distance
FROM {{pair_scores}} scores
WHERE locale < comp_locale
