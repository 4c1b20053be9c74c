WITH cells AS {{clean_observations}}, children AS (
    SELECT indicator_id, parent_locale, cells.locale_class AS child_class, interval_id, dimension_id,
        count(*) AS n_children, sum(value) AS child_sum, avg(value) AS child_mean, min(value) AS child_min,
        max(value) AS child_max
    FROM cells JOIN {{locale_classes}} USING (locale)
    WHERE parent_locale IS NOT NULL
    GROUP BY ALL
), parents AS (
    SELECT indicator_id, locale AS parent_locale, interval_id, dimension_id, value AS parent_value FROM cells
)
SELECT * FROM children LEFT JOIN parents USING (indicator_id, parent_locale, interval_id, dimension_id)
