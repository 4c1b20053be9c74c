WITH split AS (
    SELECT file_id, line_no, string_split(line_text, chr(9)) AS fields
    FROM tsv_lines
    WHERE trim(line_text, ' ' || chr(9)) <> ''
), typed AS (
    SELECT file_id, line_no,
        nullif(fields[1], '') AS indicator_id, nullif(fields[2], '') AS locale,
        nullif(fields[3], '') AS interval_id, nullif(fields[4], '') AS dimension_id,
        CASE
            WHEN regexp_full_match(trim(fields[5], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(fields[5] AS DOUBLE))
            THEN try_cast(fields[5] AS DOUBLE)
        END AS value
    FROM split
)
SELECT *,
    CASE
        WHEN indicator_id || locale || interval_id || dimension_id IS NULL THEN 'missing_key'
        WHEN value IS NULL THEN 'bad_value'
    END AS reject_reason
FROM typed
