WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(interval_id, 'Y1:[0-9]{4}') THEN interval_id[4:]::INTEGER END AS obs_year
    FROM {{zscore}}
    WHERE NOT flat
)
SELECT locale, indicator_id, locale_class, count(*) AS n_cells, avg(zscore) AS mean_zscore, latest_year,
    avg(zscore) FILTER (obs_year = latest_year) AS latest_zscore
FROM (SELECT *, max(obs_year) OVER (PARTITION BY locale, indicator_id) AS latest_year FROM dated)
GROUP BY locale, indicator_id, locale_class, latest_year
