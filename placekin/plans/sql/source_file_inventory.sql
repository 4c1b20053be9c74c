WITH records AS (
    SELECT file_id, count(*) AS n_records
    FROM (
        SELECT file_id FROM observations
        UNION ALL SELECT file_id FROM tsv_lines
        UNION ALL SELECT file_id FROM csv_lines
    )
    GROUP BY file_id
), indicators AS (
    SELECT file_id, count(*) AS n_indicators, first(indicator_id ORDER BY n DESC, indicator_id) AS main_indicator
    FROM (SELECT file_id, indicator_id, count(*) AS n FROM observations WHERE indicator_id <> '' GROUP BY ALL)
    GROUP BY file_id
)
SELECT file_id, object_key,
    CASE WHEN object_key IS NOT NULL THEN split_part(split_part(object_key, '/', -1), '.', 1) END AS name_stem,
    coalesce(n_records, 0) AS n_records, coalesce(n_indicators, 0) AS n_indicators, main_indicator,
    object_key IS NOT NULL
        AND row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, file_id DESC) > 1 AS superseded
FROM source_files
FULL JOIN records USING (file_id)
LEFT JOIN indicators USING (file_id)
