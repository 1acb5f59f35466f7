SELECT customer_id, entity_id AS tenant_id, arg_max(name, step) AS name, arg_max(is_deleted, step) AS is_deleted,
    count(*) FILTER (transition = 'update') AS updates
FROM steps WHERE dimension = 'tenant' AND held IS NOT NULL
GROUP BY customer_id, entity_id
