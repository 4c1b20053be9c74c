SELECT indicator_id, locale, interval_id, dimension_id,
    regexp_replace(locale, '(:[^:]+):[^:]+', '\1', 'g') AS locale_class,
    CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS value,
    count(*) AS n_rows,
    min(value) <> max(value) AS conflicting
FROM {{usable_rows}}
GROUP BY indicator_id, locale, interval_id, dimension_id
