SELECT customer_id, tenant_id, head, count(*) AS registry_rows,
    min(fetched_at) FILTER (last_change_id = head) AS head_since, max(fetched_at) AS last_seen_at
FROM registry_entries JOIN heads USING (customer_id, tenant_id) GROUP BY ALL
