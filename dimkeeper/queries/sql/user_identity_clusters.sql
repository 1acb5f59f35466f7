WITH RECURSIVE logins AS (
    SELECT DISTINCT customer_id, entity_id AS user_id,
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS login
    FROM audit_writes WHERE dimension = 'user' AND kind = 'upsert'
),
reach(customer_id, user_id, label) AS (
    SELECT customer_id, user_id, user_id FROM logins
    UNION
    SELECT own.customer_id, other.user_id, label
    FROM reach JOIN logins AS own USING (customer_id, user_id)
    JOIN logins AS other ON other.customer_id = own.customer_id AND other.login = own.login
    WHERE own.login <> '' AND label < other.user_id
)
SELECT customer_id, user_id, min(label) AS cluster_id, count(*) OVER (PARTITION BY customer_id, min(label)) AS cluster_size
FROM reach GROUP BY customer_id, user_id
