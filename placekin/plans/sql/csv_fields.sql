-- The fields of every CSV line that is not blank; null where its quoting is broken.
SELECT file_id, line_no,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM csv_lines
WHERE trim(line_text, ' ' || chr(9)) <> ''
