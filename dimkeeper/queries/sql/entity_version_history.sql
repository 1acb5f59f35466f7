SELECT dimension, customer_id, entity_id, row_number() OVER same_row AS version, name, is_deleted, tenant_id, change_id,
    log_time AS valid_from, lead(log_time) OVER same_row AS valid_to, lead(step) OVER same_row IS NULL AS is_current
FROM steps WHERE merge = 'replay' AND transition IS NOT NULL
WINDOW same_row AS (PARTITION BY dimension, customer_id, entity_id ORDER BY step)
