WITH scored AS (SELECT DISTINCT indicator_id, locale FROM {{local_cells}})
SELECT indicator_id, locale, count(DISTINCT request_id) AS n_requests, max(requested_at) AS last_requested_at,
    CASE
        WHEN indicator_id NOT IN (SELECT indicator_id FROM scored) THEN 'unscored_indicator'
        WHEN locale = 'US' THEN 'national'
        WHEN locale NOT IN (SELECT locale FROM locales) THEN 'unknown_place'
        ELSE 'not_reported'
    END AS cause
FROM peer_requests ANTI JOIN scored USING (indicator_id, locale)
WHERE indicator_id <> '' AND locale <> ''
GROUP BY indicator_id, locale
