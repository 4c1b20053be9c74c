SELECT indicator_id, a.locale, interval_id, dimension_id, a.value, count(*) AS n_locales,
    (1 + count(*) FILTER (round(b.value, 9) > round(a.value, 9)))::INTEGER AS value_rank,
    count(*) FILTER (round(b.value, 9) < round(a.value, 9)) / nullif(count(*) - 1, 0) AS share_below
FROM {{local_cells}} a JOIN {{local_cells}} b USING (indicator_id, locale_class, interval_id, dimension_id)
GROUP BY ALL
