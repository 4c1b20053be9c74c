WITH RECURSIVE links AS (
    SELECT indicator_id, unnest([locale, comp_locale]) AS reached, unnest([comp_locale, locale]) AS neighbour
    FROM {{mutual_peers}}
    WHERE greatest(peer_rank, reverse_rank) <= 3
), reach AS (
    SELECT DISTINCT indicator_id, locale, locale AS reached FROM {{local_cells}}
    UNION
    SELECT indicator_id, locale, neighbour FROM reach JOIN links USING (indicator_id, reached)
)
SELECT indicator_id, locale, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
