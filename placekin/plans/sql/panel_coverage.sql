WITH cells AS {{local_cells}}, register AS (
    SELECT regexp_replace(locale, '(:[^:]+):[^:]+', '\1', 'g') AS locale_class, count(*) AS class_size
    FROM locales
    GROUP BY ALL
), panels AS (
    SELECT indicator_id, locale_class, count(*) AS n_cells, count(DISTINCT locale) AS n_locales,
        count(DISTINCT interval_id) AS n_intervals, count(DISTINCT dimension_id) AS n_dimensions,
        count(DISTINCT locale) FILTER (locale IN (SELECT locale FROM locales)) AS n_registered
    FROM cells
    GROUP BY indicator_id, locale_class
), pairs AS (
    SELECT indicator_id, locale_class, sum(n * n)::BIGINT AS n_distance_rows
    FROM (SELECT indicator_id, locale_class, interval_id, count(DISTINCT locale) AS n FROM cells GROUP BY ALL)
    GROUP BY ALL
)
SELECT indicator_id, locale_class, n_cells, n_locales, n_intervals, n_dimensions,
    n_cells / (n_locales * n_intervals * n_dimensions) AS fill_rate,
    n_registered / class_size AS register_share, n_distance_rows
FROM panels JOIN pairs USING (indicator_id, locale_class) LEFT JOIN register USING (locale_class)
