SELECT page_id, dimension, entity_id, customer_id, tenant_id, change_id,
    max(change_id) OVER (
        PARTITION BY dimension, customer_id, entity_id, tenant_id ORDER BY cycle_id, page_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_change_id,
    kind <> lag(kind) OVER same_row OR kind = 'upsert' AND name <> lag(name) OVER same_row AS undoes_write,
    lead(page_id) OVER same_row IS NOT NULL AS overwritten_later
FROM stream_writes
WINDOW same_row AS (PARTITION BY dimension, customer_id, entity_id ORDER BY cycle_id, page_id)
QUALIFY change_id <= newest_change_id
