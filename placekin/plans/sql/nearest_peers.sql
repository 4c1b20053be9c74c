SELECT * FROM {{ranked_peers}} WHERE peer_rank <= 10
