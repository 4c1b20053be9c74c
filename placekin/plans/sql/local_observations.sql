SELECT *, regexp_replace(locale, '(:[^:]+):[^:]+', '\1', 'g') AS locale_class
FROM observations
WHERE locale <> 'US'
