SELECT dimension AS table_name, count(is_deleted) AS row_count, count(*) FILTER (is_deleted) AS flagged_rows
FROM (SELECT unnest(['workspace', 'user', 'group', 'llm_access_rule', 'mcp_access_rule']) AS dimension)
LEFT JOIN stored_entities USING (dimension) GROUP BY dimension
UNION ALL
SELECT dimension, count(is_deleted), count(*) FILTER (is_deleted)
FROM list_types LEFT JOIN stored_catalogue USING (dimension) WHERE dimension <> 'tenant' GROUP BY dimension
UNION ALL SELECT 'tenant', count(*), count(*) FILTER (is_deleted) FROM stored_tenants
UNION ALL SELECT 'audit', count(*), NULL FROM audit_log
UNION ALL SELECT 'change_cursor', count(*), NULL FROM change_cursors
UNION ALL SELECT 'catalogue_cursor', count(*), NULL FROM catalogue_cursors
UNION ALL SELECT 'registry_cursor', least(count(next_seq_offset), 1), NULL FROM sync_marks
UNION ALL SELECT 'catalogue_revision', least(count(schema_revision), 1), NULL FROM sync_marks
