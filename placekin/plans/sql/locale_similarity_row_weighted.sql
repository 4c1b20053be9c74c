WITH standardised AS (
    SELECT *, regexp_replace(locale, '(:[^:]+):[^:]+', '\1', 'g') AS locale_class FROM {{zscore_row_weighted}}
)
SELECT * FROM {{pair_scores}}
