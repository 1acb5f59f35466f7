SELECT customer_id, tenant_id, txn_id, count(*) AS entries, count(DISTINCT page_id) AS pages,
    count(DISTINCT cycle_id) AS cycles, min(cycle_id) AS first_cycle_id, max(cycle_id) AS last_cycle_id,
    (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) // 1000 AS open_ms
FROM (
    FROM change_entries WHERE survives AND change_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, tenant_id, change_id ORDER BY cycle_id, page_id, position) = 1
)
WHERE txn_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT page_id) > 1
