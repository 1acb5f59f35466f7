SELECT page_id, cycle_id, customer_id, tenant_id, request_offset AS gap_from, head AS gap_to, head + 1 AS resume_offset,
    CASE WHEN head IS NOT NULL THEN greatest(head - request_offset + 1, 0) END AS lost_ids,
    count(items) OVER pull AS pages_kept, coalesce(sum(items) OVER pull, 0)::BIGINT AS entries_kept
FROM change_answers JOIN pulls USING (cycle_id, customer_id, tenant_id)
WINDOW pull AS (PARTITION BY cycle_id, customer_id, tenant_id ORDER BY page_id)
QUALIFY verdict = 'gone'
