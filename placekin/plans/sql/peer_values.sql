-- The cells of a place's peers, under the place's own code.
SELECT peers.indicator_id, peers.locale, interval_id, dimension_id, comp_locale, peer_rank, value AS peer_value
FROM {{nearest_peers}} peers
JOIN {{local_cells}} cells ON cells.indicator_id = peers.indicator_id AND cells.locale = peers.comp_locale
