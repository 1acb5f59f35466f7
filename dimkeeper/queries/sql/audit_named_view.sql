SELECT a.customer_id, a.tenant_id, a.change_id, a.entity_type, a.envelope_id AS entity_id, a.action, a.changed_at,
    t.name AS tenant_name, e.name AS entity_name, e.is_deleted AS entity_deleted, u.name AS actor_name
FROM routed AS a
LEFT JOIN stored_tenants AS t ON t.customer_id = a.customer_id AND t.tenant_id = a.tenant_id
LEFT JOIN entities AS e ON e.customer_id = a.customer_id AND e.entity_id = a.envelope_id AND e.dimension = a.dimension
LEFT JOIN entities AS u ON u.customer_id = a.customer_id AND u.entity_id = a.changed_by AND u.dimension = 'user'
WHERE a.logged
