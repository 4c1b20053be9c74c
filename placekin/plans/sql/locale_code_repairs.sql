WITH codes AS (
    SELECT *, regexp_extract_all(upper(locale), '[A-Z0-9]') AS spelling, [
        CASE WHEN place = 1 THEN left(segment, 2) WHEN place % 2 = 1 THEN segment ELSE '' END
        FOR segment, place IN string_split(regexp_replace(upper(locale), '[^A-Z0-9:]', '', 'g'), ':')
    ] AS ids
    FROM (SELECT locale, registered, n_rows, n_indicators FROM {{locale_classes}} WHERE NOT registered
        UNION ALL BY NAME SELECT locale, true AS registered FROM locales)
)
SELECT locale,
    coalesce(
        (SELECT if(count(*) = 1, min(locale), NULL) FROM codes WHERE registered AND spelling = used.spelling),
        (SELECT if(count(*) = 1, min(locale), NULL) FROM codes WHERE registered AND ids = used.ids)
    ) AS suggested_locale,
    n_rows, n_indicators
FROM codes used
WHERE NOT registered
