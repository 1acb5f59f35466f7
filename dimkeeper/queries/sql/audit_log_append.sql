SELECT change_id, customer_id, tenant_id, entity_type, entity_id, action, activation_id, txn_id, changed_at,
    changed_by, machine_payload, human_payload
FROM new_audit_rows
