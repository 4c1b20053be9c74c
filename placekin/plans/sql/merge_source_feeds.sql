WITH pooled AS (
    SELECT *, 'archive' AS feed FROM {{usable_rows}}
    UNION ALL BY NAME SELECT *, 'csv' AS feed FROM {{typed_csv_lines}} WHERE reject_reason IS NULL
    UNION ALL BY NAME SELECT *, 'tsv' AS feed FROM {{typed_tsv_lines}} WHERE reject_reason IS NULL
)
SELECT indicator_id, locale, interval_id, dimension_id, avg(value) AS value, count(*) AS n_rows,
    count(DISTINCT file_id) AS n_files, list(DISTINCT feed ORDER BY feed) AS feeds
FROM pooled
GROUP BY ALL
