SELECT a.customer_id, a.changed_by, u.name AS actor_name, u.is_deleted AS actor_deleted, count(*) AS changes,
    count(*) FILTER (deletes) AS removals,
    count(DISTINCT (entity_type, envelope_id)) FILTER (envelope_id IS NOT NULL) AS entities,
    count(DISTINCT txn_id) AS transactions, min(changed_at) AS first_at, max(changed_at) AS last_at
FROM routed AS a
LEFT JOIN entities AS u ON u.customer_id = a.customer_id AND u.entity_id = a.changed_by AND u.dimension = 'user'
WHERE logged GROUP BY ALL
