WITH nation AS (
    SELECT indicator_id, interval_id, dimension_id, value AS national_value
    FROM {{clean_observations}}
    WHERE locale = 'US'
)
SELECT indicator_id, locale, interval_id, dimension_id, value, national_value, value - national_value AS difference,
    CASE WHEN abs(national_value) > 1e-9 THEN value / national_value END AS ratio
FROM {{local_cells}} LEFT JOIN nation USING (indicator_id, interval_id, dimension_id)
