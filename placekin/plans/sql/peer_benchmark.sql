SELECT indicator_id, locale, interval_id, dimension_id, value, count(peer_value) AS n_peers,
    avg(peer_value) AS peer_mean, min(peer_value) AS peer_min, max(peer_value) AS peer_max
FROM {{local_cells}} LEFT JOIN {{peer_values}} USING (indicator_id, locale, interval_id, dimension_id)
GROUP BY ALL
