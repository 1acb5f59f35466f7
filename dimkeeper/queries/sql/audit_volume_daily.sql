SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS day, customer_id, entity_type, action, count(*) AS changes,
    count(DISTINCT entity_id) AS entities, count(DISTINCT tenant_id) AS tenants, count(DISTINCT changed_by) AS actors
FROM audit_entries GROUP BY ALL
