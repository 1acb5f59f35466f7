SELECT page_id, position, customer_id, tenant_id, change_id, dimension,
    [reason FOR reason IN [
        CASE WHEN change_id IS NULL THEN 'missing_id' END,
        CASE WHEN entity_type IS NULL THEN 'missing_type' END,
        CASE WHEN action IS NULL THEN 'missing_action' END,
        CASE WHEN dimension IS NOT NULL AND entity_id IS NULL THEN 'bad_key' END,
        CASE WHEN kind = 'poison' AND name IS NULL THEN 'missing_name' END
    ] IF reason IS NOT NULL] AS reasons,
    change_id IS NOT NULL AND entity_type IS NOT NULL AND action IS NOT NULL AS auditable
FROM classified WHERE survives AND len(reasons) > 0
