WITH RECURSIVE usable AS (
    SELECT customer_id, tenant_id, cycle_id, page_id, request_offset, readable, coalesce(items, 0) AS items,
        coalesce(end_offset, pull_end) AS leads_to
    FROM change_answers JOIN pulls USING (cycle_id, customer_id, tenant_id)
),
walk(customer_id, tenant_id, reached, was_read, items) AS (
    SELECT DISTINCT customer_id, tenant_id, coalesce(next_change_offset, 1), NULL::BOOLEAN, 0::BIGINT
    FROM change_pages FULL JOIN change_cursors USING (customer_id, tenant_id)
    UNION ALL (
        SELECT customer_id, tenant_id, leads_to, readable, usable.items
        FROM walk JOIN usable USING (customer_id, tenant_id)
        WHERE leads_to > reached AND (request_offset = reached OR readable AND request_offset < reached)
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, tenant_id ORDER BY readable DESC, leads_to DESC, cycle_id DESC, page_id DESC) = 1
    )
),
walked AS (
    SELECT customer_id, tenant_id, min(reached) AS start_offset, max(reached) AS end_offset,
        count(*) FILTER (was_read) AS pages, sum(items)::BIGINT AS entries, count(*) FILTER (NOT was_read) AS skips
    FROM walk GROUP BY ALL
)
SELECT walked.*, CASE WHEN furthest > end_offset THEN 'hole' ELSE 'caught_up' END AS stop_reason
FROM walked LEFT JOIN (
    SELECT customer_id, tenant_id, max(request_offset) AS furthest FROM usable WHERE readable GROUP BY ALL
) USING (customer_id, tenant_id)
