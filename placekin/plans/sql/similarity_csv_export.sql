WITH rendered AS (
    SELECT *, [
        '{' || array_to_string([
            CASE
                WHEN regexp_matches(label, '^[Nn][Uu][Ll][Ll]$|[{},"\\[:space:]]')
                THEN '"' || replace(replace(label, '\', '\\'), '"', '\"') || '"'
                ELSE label
            END
            FOR label IN labels
        ], ',') || '}'
        FOR labels IN [compared_intervals, compared_dimensions]
    ] AS literals
    FROM {{locale_similarity}}
)
SELECT locale, comp_locale, adjusted_correlation, weighted_distance, indicator_id,
    literals[1] AS compared_intervals, literals[2] AS compared_dimensions
FROM rendered
