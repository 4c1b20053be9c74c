WITH stripped AS (
    SELECT * REPLACE (regexp_replace(dimension_id, '^[^>]*>', '') AS dimension_id) FROM observations
)
SELECT * FROM (WITH observations AS (SELECT * FROM stripped) SELECT * FROM {{locale_similarity}})
