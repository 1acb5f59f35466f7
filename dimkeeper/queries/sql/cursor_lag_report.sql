SELECT customer_id, tenant_id, head, coalesce(final_cursors.next_change_offset, 1) AS next_change_offset,
    greatest(head - coalesce(final_cursors.next_change_offset, 1) + 1, 0) AS behind_ids,
    max(fetched_at) FILTER (readable AND survives) AS last_pulled_at, count(*) FILTER (failed) AS failed_pages
FROM heads LEFT JOIN final_cursors USING (customer_id, tenant_id) LEFT JOIN change_answers USING (customer_id, tenant_id)
GROUP BY ALL
