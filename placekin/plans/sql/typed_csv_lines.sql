WITH split AS {{csv_fields}}, records AS (
    SELECT line.file_id, line.line_no, header.fields AS names,
        CASE WHEN len(line.fields) = len(header.fields) THEN line.fields END AS fields,
        split_part(split_part(object_key, '/', -1), '.', 1) AS stem
    FROM split line
    LEFT JOIN split header ON header.file_id = line.file_id AND header.line_no = 1
    LEFT JOIN source_files ON source_files.file_id = line.file_id
    WHERE line.line_no > 1
), picked AS (
    SELECT file_id, line_no, fields IS NULL AS malformed,
        nullif(
            CASE WHEN fields IS NOT NULL THEN coalesce(fields[list_position(names, 'indicator_id')], stem) END, ''
        ) AS indicator_id,
        nullif(fields[list_position(names, 'locale')], '') AS locale,
        nullif(fields[list_position(names, 'interval')], '') AS interval_id,
        nullif(fields[list_position(names, 'dimension_id')], '') AS dimension_id,
        fields[list_position(names, 'value')] AS figure
    FROM records
)
SELECT file_id, line_no, indicator_id, locale, interval_id, dimension_id,
    CASE
        WHEN regexp_full_match(trim(figure, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(figure AS DOUBLE))
        THEN try_cast(figure AS DOUBLE)
    END AS value,
    CASE
        WHEN malformed THEN 'malformed'
        WHEN indicator_id || locale || interval_id || dimension_id IS NULL THEN 'missing_key'
        WHEN value IS NULL THEN 'bad_value'
    END AS reject_reason
FROM picked
