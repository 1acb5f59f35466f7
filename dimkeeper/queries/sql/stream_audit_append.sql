SELECT customer_id, tenant_id, entity_type, count(*) AS audit_rows, count(page_id) AS appended_rows,
    count(DISTINCT change_id) AS distinct_ids, max(change_id) AS last_change_id
FROM (FROM audit_log UNION ALL BY NAME FROM new_audit_rows) GROUP BY ALL
