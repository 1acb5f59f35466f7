SELECT customer_id, entity_id AS rule_id,
    max(name) FILTER (dimension = 'llm_access_rule') AS llm_name,
    max(is_deleted) FILTER (dimension = 'llm_access_rule') AS llm_deleted,
    max(name) FILTER (dimension = 'mcp_access_rule') AS mcp_name,
    max(is_deleted) FILTER (dimension = 'mcp_access_rule') AS mcp_deleted,
    count(*) FILTER (NOT is_deleted) = 2 AS live_in_both
FROM merged WHERE merge = 'stream' AND dimension LIKE '%_access_rule' GROUP BY customer_id, entity_id
