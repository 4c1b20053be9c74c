SELECT indicator_id, locale, interval_id, dimension_id, locale_class, value,
    n_locales, mean_value, stddev_value, min_value, max_value
FROM {{local_cells}} JOIN {{cell_stats}} USING (indicator_id, interval_id, dimension_id)
