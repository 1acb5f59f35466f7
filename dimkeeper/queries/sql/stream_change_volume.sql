SELECT window_start, entity_type, count(*) AS changes, count(*) FILTER (action = 'DELETE') AS deletes
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, changed_at, 'UTC') - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM audit_entries WHERE changed_at IS NOT NULL
)
GROUP BY ALL
