SELECT dimension, customer_id, entity_id, CASE
        WHEN a.name IS NULL THEN 'not_in_audit'
        WHEN s.name IS NULL THEN 'not_stored'
        WHEN a.is_deleted = s.is_deleted THEN 'name'
        WHEN a.name = s.name THEN 'flag'
        ELSE 'name_and_flag' END AS finding,
    s.name AS stored_name, s.is_deleted AS stored_deleted, a.name AS audit_name, a.is_deleted AS audit_deleted
FROM entities AS s FULL JOIN (FROM merged WHERE merge = 'replay') AS a USING (dimension, customer_id, entity_id)
WHERE a.name IS DISTINCT FROM s.name OR a.is_deleted IS DISTINCT FROM s.is_deleted
