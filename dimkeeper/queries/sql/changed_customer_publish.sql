SELECT dimension, customer_id, count(old.name) AS rows_before, count(*) - count(old.name) AS rows_added,
    count(*) FILTER (old.name <> new.name OR old.is_deleted <> new.is_deleted) AS rows_changed, count(*) AS rows_after
FROM merged AS new LEFT JOIN entities AS old USING (dimension, customer_id, entity_id)
WHERE merge = 'stream' GROUP BY ALL HAVING rows_added + rows_changed > 0
