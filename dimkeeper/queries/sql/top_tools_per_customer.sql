WITH ranked AS (
    SELECT customer_id, mcp_tool_id, count(*) AS tool_calls,
        count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS share,
        (row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, mcp_tool_id))::INT AS place
    FROM calls WHERE mcp_tool_id IS NOT NULL GROUP BY customer_id, mcp_tool_id
)
SELECT customer_id, place, mcp_tool_id, tool.name AS tool_name, server.name AS server_name, tool_calls AS calls, share
FROM ranked
LEFT JOIN catalogue AS tool ON tool.entity_id = mcp_tool_id AND tool.dimension = 'mcp_tool'
LEFT JOIN catalogue AS server ON server.entity_id = tool.parent_id AND server.dimension = 'mcp_server'
WHERE place <= 5
