SELECT customer_id, tenant_id, head, coalesce(next_change_offset, 1) AS from_offset,
    next_change_offset IS NULL AS first_contact, head - from_offset + 1 AS pending_ids,
    (pending_ids + 999) // 1000 AS min_pages
FROM heads LEFT JOIN change_cursors USING (customer_id, tenant_id) WHERE head >= from_offset
