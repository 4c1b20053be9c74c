SELECT indicator_id, locale, dimension_id, count(*) AS n_years, regr_slope(value, obs_year) AS slope,
    max(obs_year) + 1 AS forecast_year,
    avg(value) + regr_slope(value, obs_year) * (max(obs_year) + 1 - avg(obs_year)) AS forecast,
    CASE WHEN min(value) <> max(value) THEN regr_r2(value, obs_year) END AS r_squared
FROM {{yearly_cells}}
GROUP BY ALL
HAVING count(*) >= 5
