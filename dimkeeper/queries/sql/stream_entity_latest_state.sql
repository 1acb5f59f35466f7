SELECT customer_id, tenant_id, dimension, entity_id, arg_max(name, change_id) FILTER (kind = 'upsert') AS name,
    arg_max(kind, change_id) = 'tombstone' AS is_deleted, max(change_id) AS last_change_id
FROM audit_writes GROUP BY ALL HAVING bool_or(kind = 'upsert')
