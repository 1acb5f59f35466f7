WITH fields AS (
    SELECT entity_type, customer_id, cycle_id, unnest(json_keys(m)) AS field, unnest(json_type(m, '$.*')) AS sent_type
    FROM payloads WHERE NOT logged AND entity_type IS NOT NULL AND json_type(m) = 'OBJECT'
)
SELECT entity_type, field, CASE
        WHEN sent_type = 'VARCHAR' THEN 'string'
        WHEN sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(sent_type) END AS json_type,
    count(*) AS entries, count(DISTINCT customer_id) AS customers, min(cycle_id) AS first_cycle_id,
    max(cycle_id) AS last_cycle_id, CASE entity_type
        WHEN 'WORKSPACE' THEN field IN ('isDeleted', 'op', 'id', 'workspaceId', 'workspaceName', 'name')
        WHEN 'USER' THEN field IN ('isDeleted', 'op', 'id', 'userId', 'userName', 'email')
        WHEN 'USERGROUP' THEN field IN ('isDeleted', 'op', 'id', 'userGroupId', 'groupId', 'groupName', 'name')
        WHEN 'RULE' THEN field IN ('isDeleted', 'op', 'id', 'ruleId', 'name', 'ruleType')
        ELSE false END AS is_declared
FROM fields GROUP BY ALL
