SELECT indicator_id, locale, dimension_id, try_cast(interval_id[4:] AS INTEGER) AS obs_year, value
FROM {{clean_observations}}
WHERE regexp_full_match(interval_id, 'Y1:[0-9]{4}')
