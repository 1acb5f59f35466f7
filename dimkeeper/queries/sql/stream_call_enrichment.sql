SELECT c.customer_id, c.tenant_id, workspace_id, (called_at AT TIME ZONE 'UTC')::DATE AS day, t.name AS tenant_name,
    w.name AS workspace_name, count(*) AS calls, coalesce(sum(tokens), 0)::BIGINT AS tokens
FROM calls AS c
LEFT JOIN stored_tenants AS t ON t.customer_id = c.customer_id AND t.tenant_id = c.tenant_id
LEFT JOIN entities AS w ON w.customer_id = c.customer_id AND w.entity_id = workspace_id AND w.dimension = 'workspace'
GROUP BY ALL
