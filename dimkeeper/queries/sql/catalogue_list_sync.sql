SELECT dimension, customer_id, entity_id, name, parent_id, is_deleted FROM merged WHERE merge = 'list'
