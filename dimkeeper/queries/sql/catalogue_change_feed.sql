SELECT cycle_id, page_id, dimension, customer_id, entity_id, transition, held_before.name AS old_name,
    held_before.parent_id AS old_parent_id, CASE WHEN transition <> 'insert' THEN flag_before END AS was_deleted,
    name AS new_name, parent_id AS new_parent_id
FROM steps WHERE merge = 'list' AND transition IS NOT NULL
