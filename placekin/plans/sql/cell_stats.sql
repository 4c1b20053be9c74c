SELECT indicator_id, interval_id, dimension_id, count(*) AS n_locales, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM {{local_cells}}
GROUP BY ALL
