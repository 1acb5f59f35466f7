WITH RECURSIVE created AS (
    SELECT customer_id, entity_id AS user_id, changed_by AS creator_id
    FROM audit_entries WHERE entity_type = 'USER' AND entity_id IS NOT NULL
    QUALIFY action = 'CREATE'
        AND row_number() OVER (PARTITION BY customer_id, entity_id ORDER BY log_time NULLS FIRST, tenant_id, change_id) = 1
),
walk(customer_id, user_id, reached, visited) AS (
    SELECT customer_id, user_id, user_id, []::BIGINT[] FROM created
    UNION ALL
    SELECT walk.customer_id, walk.user_id, creator_id, list_append(visited, reached)
    FROM walk JOIN created ON created.customer_id = walk.customer_id AND created.user_id = reached
    WHERE creator_id IS NOT NULL AND NOT list_contains(visited, reached)
)
SELECT customer_id, user_id, creator_id, CASE WHEN NOT list_contains(visited, reached) THEN reached END AS root_id,
    CASE WHEN NOT list_contains(visited, reached) THEN len(visited) END AS depth
FROM created JOIN walk USING (customer_id, user_id)
QUALIFY row_number() OVER (PARTITION BY customer_id, user_id ORDER BY len(visited) DESC) = 1
