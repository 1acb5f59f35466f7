SELECT page_id, dimension, entity_id, customer_id, position, change_id, kind, name, superseded
FROM page_events WHERE wins AND entity_id IS NOT NULL
