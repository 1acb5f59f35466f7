SELECT cycle_id, customer_id, tenant_id, max(last_change_id) AS head, count(*) AS registry_rows,
    (rank() OVER (PARTITION BY cycle_id ORDER BY min(place)))::INT AS pull_rank
FROM (SELECT *, row_number() OVER (ORDER BY page_id, seq NULLS LAST, position) AS place FROM registry_entries)
GROUP BY cycle_id, customer_id, tenant_id
