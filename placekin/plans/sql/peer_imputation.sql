SELECT indicator_id, locale, interval_id, dimension_id, avg(peer_value) AS imputed_value, count(*) AS n_donors,
    arg_min(comp_locale, peer_rank) AS nearest_donor
FROM {{peer_values}} ANTI JOIN {{local_cells}} USING (indicator_id, locale, interval_id, dimension_id)
GROUP BY ALL
