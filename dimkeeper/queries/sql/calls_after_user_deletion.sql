WITH suspect AS (
    SELECT call_id, c.customer_id, user_id, called_at, tokens
    FROM calls AS c JOIN audit_writes AS w ON w.customer_id = c.customer_id AND w.entity_id = user_id
    WHERE dimension = 'user' AND (log_time IS NULL OR log_time <= called_at)
    GROUP BY ALL HAVING arg_max(kind, turn) = 'tombstone'
)
SELECT s.customer_id, user_id, u.name AS user_name, count(*) AS calls, coalesce(sum(tokens), 0)::BIGINT AS tokens,
    min(called_at) AS first_call_at, max(called_at) AS last_call_at
FROM suspect AS s LEFT JOIN entities AS u ON u.customer_id = s.customer_id AND u.entity_id = user_id AND u.dimension = 'user'
GROUP BY ALL
