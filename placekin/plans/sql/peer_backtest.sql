WITH dated AS (
    SELECT *, interval_id = max(interval_id) OVER (PARTITION BY indicator_id) AS is_latest
    FROM {{usable_rows}}
    WHERE locale <> 'US' AND regexp_full_match(interval_id, 'Y1:[0-9]{4}')
), past_peers AS (
    WITH observations AS (SELECT * FROM dated WHERE NOT is_latest) SELECT * FROM {{nearest_peers}}
), held_out AS (
    WITH observations AS (SELECT * FROM dated WHERE is_latest) SELECT * FROM {{local_cells}}
), errors AS (
    SELECT own.indicator_id, own.locale_class, own.value,
        abs(own.value - avg(other.value) FILTER (peer_rank IS NOT NULL)) AS by_peers,
        abs(own.value - avg(other.value)) AS by_class, bool_or(peer_rank IS NULL) AS has_stranger
    FROM held_out own
    JOIN held_out other USING (indicator_id, locale_class, dimension_id)
    LEFT JOIN past_peers p ON (p.indicator_id, p.locale, p.comp_locale) = (own.indicator_id, own.locale, other.locale)
    WHERE own.locale <> other.locale
    GROUP BY own.indicator_id, own.locale_class, own.locale, own.dimension_id, own.value
)
SELECT indicator_id, locale_class, count(*) AS n_cells, avg(by_peers) AS peer_error, avg(by_class) AS class_error,
    CASE
        WHEN bool_or(has_stranger) AND avg(by_class) > 1e-9 * (1 + avg(abs(value))) THEN 1 - avg(by_peers) / avg(by_class)
    END AS skill
FROM errors
WHERE by_peers IS NOT NULL
GROUP BY ALL
