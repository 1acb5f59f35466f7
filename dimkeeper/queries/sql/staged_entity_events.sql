SELECT page_id, position, dimension, customer_id, tenant_id, change_id, entity_id, name, kind FROM page_events
