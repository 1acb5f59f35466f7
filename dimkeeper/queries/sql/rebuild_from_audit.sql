SELECT dimension, customer_id, entity_id, name, is_deleted, tenant_id AS last_tenant_id, change_id AS last_change_id
FROM merged WHERE merge = 'replay'
