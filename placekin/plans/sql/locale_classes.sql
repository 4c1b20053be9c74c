SELECT locale,
    regexp_replace(locale, '(:[^:]+):[^:]+', '\1', 'g') AS locale_class,
    CASE WHEN regexp_full_match(locale, '[^:]*(:[^:]*:[^:]*)+') THEN regexp_replace(locale, ':[^:]*:[^:]*$', '') END
        AS parent_locale,
    locale IN (SELECT locale FROM locales) AS registered,
    count(*) AS n_rows,
    count(DISTINCT nullif(indicator_id, '')) AS n_indicators
FROM observations
WHERE locale <> ''
GROUP BY locale
