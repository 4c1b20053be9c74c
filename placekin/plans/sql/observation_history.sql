WITH published AS (
    SELECT indicator_id, locale, interval_id, dimension_id, file_id, last_modified, max(value) AS value
    FROM {{usable_rows}} JOIN source_files USING (file_id)
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM published
    QUALIFY value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY indicator_id, locale, interval_id, dimension_id ORDER BY last_modified, file_id
    )
)
SELECT indicator_id, locale, interval_id, dimension_id, (row_number() OVER cell)::INTEGER AS version_no,
    value, file_id, last_modified AS valid_from, lead(last_modified) OVER cell AS valid_to
FROM changes
WINDOW cell AS (PARTITION BY indicator_id, locale, interval_id, dimension_id ORDER BY last_modified, file_id)
