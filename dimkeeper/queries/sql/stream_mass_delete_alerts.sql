SELECT customer_id, changed_by, time_bucket(INTERVAL 10 MINUTES, changed_at, 'UTC') AS window_start,
    count(DISTINCT (dimension, entity_id)) AS entities, min(changed_at) AS first_at, max(changed_at) AS last_at
FROM audit_writes WHERE kind = 'tombstone' AND changed_at IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT (dimension, entity_id)) >= 5
