SELECT page_id, dimension, entity_id, customer_id, tenant_id, change_id, transition, held_before.name AS old_name,
    CASE WHEN transition <> 'insert' THEN flag_before END AS was_deleted, name AS new_name
FROM steps WHERE merge = 'stream' AND transition IS NOT NULL
