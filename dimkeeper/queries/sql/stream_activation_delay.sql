SELECT c.customer_id, c.tenant_id, c.change_id, c.activation_id,
    first(a.change_id ORDER BY a.changed_at, a.change_id) AS activation_change_id,
    min(epoch_us(a.changed_at) - epoch_us(c.changed_at)) // 1000 AS delay_ms
FROM audit_entries AS c
LEFT JOIN audit_entries AS a
    ON a.customer_id = c.customer_id AND a.tenant_id = c.tenant_id AND a.activation_id = c.activation_id
    AND a.entity_type = 'ACTIVATION' AND a.changed_at BETWEEN c.changed_at AND c.changed_at + INTERVAL 24 HOURS
WHERE c.entity_type <> 'ACTIVATION' AND c.activation_id IS NOT NULL AND c.changed_at IS NOT NULL GROUP BY ALL
