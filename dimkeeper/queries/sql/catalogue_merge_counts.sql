SELECT cycle_id, dimension, count(items) AS lists, sum(items)::BIGINT AS members, count(kind) AS skipped,
    count(*) FILTER (transition = 'insert') AS inserted, count(*) FILTER (transition = 'update') AS updated,
    count(*) FILTER (transition = 'delete') AS deleted
FROM (
    SELECT cycle_id, dimension, items FROM lists WHERE accepted
    UNION ALL BY NAME SELECT cycle_id, dimension, kind FROM members WHERE accepted AND kind = 'poison'
    UNION ALL BY NAME SELECT cycle_id, dimension, transition FROM steps WHERE merge = 'list' AND transition IS NOT NULL
)
GROUP BY ALL
