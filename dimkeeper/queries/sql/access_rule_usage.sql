SELECT dimension, r.customer_id, entity_id AS rule_id, name, count(call_id) AS calls, count(DISTINCT user_id) AS users,
    max(called_at) AS last_called_at
FROM entities AS r
LEFT JOIN calls AS c ON c.customer_id = r.customer_id AND access_rule_id = entity_id
    AND dimension = IF(model_id IS NULL, 'mcp_access_rule', 'llm_access_rule')
WHERE dimension LIKE '%_access_rule' AND NOT is_deleted GROUP BY ALL
