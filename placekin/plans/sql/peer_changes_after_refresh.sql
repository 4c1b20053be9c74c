WITH earlier AS (
    SELECT *
    FROM observations
    WHERE file_id IN (SELECT file_id FROM source_files WHERE last_modified < TIMESTAMP '2024-03-20')
), old_lists AS (
    WITH observations AS (SELECT * FROM earlier) SELECT * FROM {{nearest_peers}}
)
SELECT indicator_id, locale, comp_locale, old_lists.peer_rank AS old_rank, new_lists.peer_rank AS new_rank,
    CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'moved' END AS change_kind
FROM old_lists FULL JOIN {{nearest_peers}} new_lists USING (indicator_id, locale, comp_locale)
WHERE old_lists.peer_rank IS DISTINCT FROM new_lists.peer_rank
