SELECT child.dimension, child.entity_id, child.name, child.parent_id,
    IF(parent.name IS NULL, 'parent_missing', 'parent_deleted') AS problem, parent.name AS parent_name
FROM merged AS child
LEFT JOIN merged AS parent
    ON parent.entity_id = child.parent_id AND parent.dimension = IF(child.dimension = 'model', 'provider', 'mcp_server')
WHERE child.dimension IN ('model', 'mcp_tool') AND NOT child.is_deleted AND parent.is_deleted IS NOT FALSE
