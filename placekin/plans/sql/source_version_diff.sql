WITH rewrites AS (
    SELECT object_key, file_id, lag(file_id) OVER (PARTITION BY object_key ORDER BY last_modified, file_id) AS previous
    FROM source_files
    WHERE object_key IS NOT NULL
    QUALIFY previous IS NOT NULL
), sides AS (
    SELECT object_key, r.file_id, previous AS previous_file_id, indicator_id, locale, interval_id, dimension_id,
        max(value) FILTER (u.file_id = previous) AS old_value, max(value) FILTER (u.file_id = r.file_id) AS new_value
    FROM rewrites r JOIN {{usable_rows}} u ON u.file_id IN (r.file_id, previous)
    GROUP BY ALL
)
SELECT * EXCLUDE (old_value, new_value),
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'withdrawn' ELSE 'revised' END AS change_kind,
    old_value, new_value
FROM sides
WHERE old_value IS DISTINCT FROM new_value
