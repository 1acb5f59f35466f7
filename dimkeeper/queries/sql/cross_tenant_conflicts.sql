SELECT dimension, customer_id, entity_id, count(DISTINCT tenant_id) AS tenants, count(*) AS writes,
    count(*) FILTER (hands_over) AS handovers, count(*) FILTER (hands_over AND disagrees) AS conflicts,
    last(tenant_id ORDER BY cycle_id, page_id) AS last_tenant_id
FROM (
    SELECT *, tenant_id <> lag(tenant_id) OVER same_row AS hands_over,
        kind <> lag(kind) OVER same_row OR kind = 'upsert' AND name <> lag(name) OVER same_row AS disagrees
    FROM stream_writes WINDOW same_row AS (PARTITION BY dimension, customer_id, entity_id ORDER BY cycle_id, page_id)
)
GROUP BY ALL HAVING tenants > 1
