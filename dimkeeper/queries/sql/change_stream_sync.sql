SELECT dimension, customer_id, entity_id, name, is_deleted FROM merged WHERE merge = 'stream'
