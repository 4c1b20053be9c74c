WITH standardised AS {{zscore}}, yearly AS (
    SELECT *, try_cast(interval_id[4:] AS INTEGER) AS obs_year
    FROM {{pair_distances}}
    WHERE locale < comp_locale AND n_dimensions > 0 AND regexp_full_match(interval_id, 'Y1:[0-9]{4}')
)
SELECT indicator_id, locale, comp_locale, count(*) AS n_years, min(obs_year) AS first_year, max(obs_year) AS last_year,
    arg_min(distance, obs_year) AS first_distance, arg_max(distance, obs_year) AS last_distance,
    regr_slope(distance, obs_year) AS slope
FROM yearly
GROUP BY ALL
HAVING count(*) >= 5
