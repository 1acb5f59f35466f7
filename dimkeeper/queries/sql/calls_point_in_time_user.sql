WITH versions AS (
    SELECT customer_id, entity_id AS user_id, coalesce(log_time, '-infinity') AS called_at,
        arg_max(name, step) AS login_then, arg_max(is_deleted, step) AS deleted_then
    FROM steps WHERE merge = 'replay' AND dimension = 'user' AND held IS NOT NULL GROUP BY ALL
),
latest AS (SELECT customer_id, user_id, arg_max(login_then, called_at) AS login_now FROM versions GROUP BY ALL)
SELECT call_id, customer_id, user_id, login_then, deleted_then, login_then <> login_now AS renamed_since
FROM calls ASOF LEFT JOIN versions USING (customer_id, user_id, called_at) LEFT JOIN latest USING (customer_id, user_id)
WHERE user_id IS NOT NULL
