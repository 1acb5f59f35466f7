SELECT cycle_id, dimension, count(*) FILTER (transition = 'insert') AS inserted,
    count(*) FILTER (transition = 'update') AS updated, count(*) FILTER (transition = 'delete') AS deleted,
    count(*) FILTER (transition IS NULL) AS unchanged
FROM steps WHERE merge = 'stream' AND kind <> 'stored' GROUP BY ALL
