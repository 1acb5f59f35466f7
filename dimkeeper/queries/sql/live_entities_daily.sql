SELECT *, (sum(added - removed) OVER (PARTITION BY dimension, customer_id ORDER BY day NULLS FIRST))::BIGINT AS live
FROM (
    SELECT dimension, customer_id, (log_time AT TIME ZONE 'UTC')::DATE AS day,
        count(*) FILTER (transition = 'insert' OR transition = 'update' AND flag_before) AS added,
        count(*) FILTER (transition = 'delete') AS removed,
        count(*) FILTER (transition = 'update' AND NOT flag_before) AS renamed
    FROM steps WHERE merge = 'replay' AND transition IS NOT NULL GROUP BY ALL
)
