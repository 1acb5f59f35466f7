SELECT entity_type, action, count(*) AS entries, count(DISTINCT page_id) AS pages,
    count(DISTINCT (customer_id, tenant_id)) AS pairs, count(dimension) AS routed
FROM routed WHERE survives GROUP BY ALL
