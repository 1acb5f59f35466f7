SELECT dimension AS table_name,
    count(*) FILTER (is_last AND held IS NOT NULL) AS row_count,
    count(*) FILTER (is_last AND held IS NOT NULL AND is_deleted) AS flagged_rows,
    count(*) FILTER (transition = 'insert') AS inserted,
    count(*) FILTER (transition = 'update') AS updated,
    count(*) FILTER (transition = 'delete') AS deleted
FROM (
    SELECT unnest(['workspace', 'user', 'group', 'llm_access_rule', 'mcp_access_rule']) AS dimension
    UNION ALL SELECT dimension FROM list_types
) LEFT JOIN (FROM steps WHERE merge <> 'replay') USING (dimension)
GROUP BY dimension
UNION ALL
SELECT 'audit', count(*) + (SELECT count(*) FROM audit_log), 0, count(*), 0, 0 FROM new_audit_rows
