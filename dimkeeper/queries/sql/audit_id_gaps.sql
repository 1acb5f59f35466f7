SELECT customer_id, tenant_id, change_id + 1 AS gap_from, bound - 1 AS gap_to, bound - change_id - 1 AS missing_ids,
    changed_at AS before_at, after_at, at_end
FROM (
    SELECT *, coalesce(lead(change_id) OVER pair, next_change_offset) AS bound, lead(changed_at) OVER pair AS after_at,
        lead(change_id) OVER pair IS NULL AS at_end
    FROM audit_entries LEFT JOIN change_cursors USING (customer_id, tenant_id)
    WINDOW pair AS (PARTITION BY customer_id, tenant_id ORDER BY change_id)
)
WHERE bound > change_id + 1
