WITH paced AS (
    SELECT *, epoch_us(changed_at) - epoch_us(lag(changed_at) OVER actor) > 1800000000 AS opens
    FROM audit_entries WHERE changed_by IS NOT NULL AND changed_at IS NOT NULL
    WINDOW actor AS (PARTITION BY customer_id, changed_by ORDER BY changed_at)
)
SELECT customer_id, changed_by, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS changes,
    count(*) FILTER (action = 'DELETE') AS deletes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id, changed_by ORDER BY changed_at) AS number FROM paced)
GROUP BY customer_id, changed_by, number
