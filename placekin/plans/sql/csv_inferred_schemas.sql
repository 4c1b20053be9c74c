WITH split AS {{csv_fields}}, declared AS (
    SELECT file_id, len(fields) AS width, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM split
    WHERE line_no = 1
), entries AS (
    SELECT declared.file_id, column_no, column_name, trim(line.fields[column_no], ' ') AS field
    FROM declared
    LEFT JOIN split line ON line.file_id = declared.file_id AND line.line_no > 1 AND len(line.fields) = width
)
SELECT file_id, column_no::INTEGER AS column_no, column_name,
    CASE
        WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]{1,18}')) FILTER (field <> '') THEN 'integer'
        WHEN bool_and(
            regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        ) FILTER (field <> '') THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (field <> '') AS n_filled,
    count(*) FILTER (field = '') AS n_empty
FROM entries
GROUP BY file_id, column_no, column_name
