SELECT indicator_id, locale, comp_locale, avg(distance) AS mean_distance, min(distance) AS min_distance,
    max(distance) AS max_distance, list(interval_id ORDER BY interval_id) AS compared_intervals
FROM {{distances_over_time}}
GROUP BY ALL
