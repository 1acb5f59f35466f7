SELECT call_id, t.name AS tenant_name, u.name AS user_name, w.name AS workspace_name, r.name AS rule_name,
    model.name AS model_name, provider.name AS provider_name, tool.name AS tool_name, server.name AS server_name
FROM calls AS c
LEFT JOIN stored_tenants AS t ON t.customer_id = c.customer_id AND t.tenant_id = c.tenant_id
LEFT JOIN entities AS u ON u.customer_id = c.customer_id AND u.entity_id = user_id AND u.dimension = 'user'
LEFT JOIN entities AS w ON w.customer_id = c.customer_id AND w.entity_id = workspace_id AND w.dimension = 'workspace'
LEFT JOIN entities AS r ON r.customer_id = c.customer_id AND r.entity_id = access_rule_id
    AND r.dimension = IF(model_id IS NULL, 'mcp_access_rule', 'llm_access_rule')
LEFT JOIN catalogue AS model ON model.entity_id = model_id AND model.dimension = 'model'
LEFT JOIN catalogue AS provider ON provider.entity_id = model.parent_id AND provider.dimension = 'provider'
LEFT JOIN catalogue AS tool ON tool.entity_id = mcp_tool_id AND tool.dimension = 'mcp_tool'
LEFT JOIN catalogue AS server ON server.entity_id = tool.parent_id AND server.dimension = 'mcp_server'
