SELECT indicator_id, locale, interval_id, dimension_id, locale_class, value
FROM {{clean_observations}}
WHERE locale <> 'US'
