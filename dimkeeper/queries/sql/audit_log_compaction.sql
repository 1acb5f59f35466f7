SELECT customer_id, tenant_id, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    min(change_id) AS first_change_id, max(change_id) AS last_change_id,
    sum(strlen(concat(machine_payload, human_payload)))::BIGINT AS payload_bytes
FROM (SELECT *, count(*) AS copies FROM audit_log GROUP BY ALL)
GROUP BY ALL
