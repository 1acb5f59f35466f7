WITH server_members AS (
    SELECT *, m ->> 'serverUrl' AS server_url, m ->> 'category' AS category, m ->> 'risk' AS risk,
        m ->> 'defaultAccessMode' AS access_mode
    FROM members WHERE accepted AND dimension = 'mcp_server' AND entity_id IS NOT NULL
),
server_writes AS (
    FROM server_members WHERE kind = 'tombstone' OR name || server_url || category || risk || access_mode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id, entity_id ORDER BY member_name DESC) = 1
),
servers AS (
    SELECT entity_id AS mcp_server_id, last(kind ORDER BY cycle_id, page_id) = 'tombstone' AS is_deleted,
        last(struct_pack(name, server_url, category, risk, access_mode) ORDER BY cycle_id, page_id)
            FILTER (kind = 'upsert') AS kept
    FROM server_writes GROUP BY entity_id
)
SELECT mcp_server_id, kept.*, is_deleted FROM servers WHERE kept IS NOT NULL
