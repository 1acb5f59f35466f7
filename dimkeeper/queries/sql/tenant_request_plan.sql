WITH known AS (
    SELECT customer_id, tenant_id, CASE WHEN old_offset IS NULL THEN first_moved_cycle_id END AS known_since_cycle_id
    FROM final_cursors
),
answered AS (
    SELECT customer_id, tenant_id, count(*) AS landed, max(cycle_id) AS last_answer_cycle_id
    FROM lists WHERE accepted AND dimension = 'tenant' GROUP BY ALL
)
SELECT known.*,
    (SELECT count(*) FROM revisions WHERE cycle_id >= coalesce(known_since_cycle_id, cycle_id)) AS requests_due,
    coalesce(answered.landed, 0) AS answers, last_answer_cycle_id
FROM known LEFT JOIN answered USING (customer_id, tenant_id)
