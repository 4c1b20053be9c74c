WITH dimensions AS (
    SELECT indicator_id, dimension_id, regexp_replace(dimension_id, '^[^>]*>', '') AS clean_dimension,
        count(*) AS n_rows
    FROM observations
    WHERE indicator_id <> '' AND dimension_id <> ''
    GROUP BY ALL
)
SELECT indicator_id, dimension_id,
    CASE WHEN contains(dimension_id, '>') THEN split_part(dimension_id, '>', 1) END AS study_id,
    clean_dimension, string_split(clean_dimension, '>') AS path, n_rows,
    count(*) OVER (PARTITION BY indicator_id, clean_dimension) AS n_variants
FROM dimensions
