SELECT dimension, customer_id, entity_id,
    last(name ORDER BY cycle_id, page_id) FILTER (kind = 'upsert') AS name,
    last(kind ORDER BY cycle_id, page_id) = 'tombstone' AS is_deleted,
    min(cycle_id) FILTER (kind = 'upsert') AS first_cycle_id
FROM stream_writes ANTI JOIN change_cursors USING (customer_id, tenant_id)
GROUP BY ALL HAVING bool_or(kind = 'upsert')
