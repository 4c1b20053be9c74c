WITH yearly AS (
    SELECT *, try_cast(interval_id[4:] AS INTEGER) AS obs_year
    FROM {{zscore}}
    WHERE regexp_full_match(interval_id, 'Y1:[0-9]{4}')
)
SELECT indicator_id, locale, dimension_id, obs_year, yearly.value, earlier.value AS previous_value,
    yearly.value - earlier.value AS value_change,
    CASE WHEN NOT yearly.flat AND NOT earlier.flat THEN yearly.zscore - earlier.zscore END AS zscore_change
FROM yearly
LEFT JOIN (SELECT * REPLACE (obs_year + 1 AS obs_year) FROM yearly) earlier
    USING (indicator_id, locale, dimension_id, obs_year)
