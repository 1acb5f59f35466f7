WITH captured AS (SELECT dimension, customer_id, entity_id, name, is_deleted FROM merged WHERE merge = 'stream')
SELECT g.customer_id, g.entity_id AS group_id, g.name, count(*) FILTER (NOT u.is_deleted) AS live_members,
    count(*) FILTER (u.is_deleted) AS deleted_members, count(link.user_id) - count(u.name) AS unknown_members
FROM captured AS g
LEFT JOIN memberships AS link ON link.customer_id = g.customer_id AND link.group_id = g.entity_id AND NOT link.is_deleted
LEFT JOIN captured AS u ON u.customer_id = g.customer_id AND u.entity_id = link.user_id AND u.dimension = 'user'
WHERE g.dimension = 'group' AND NOT g.is_deleted GROUP BY ALL
