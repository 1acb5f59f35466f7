WITH displayed AS (
    SELECT *, lag(change_id) OVER entity AS previous_change_id, lag(human_payload) OVER entity AS previous_payload
    FROM audit_entries
    WHERE entity_id IS NOT NULL AND CASE WHEN json_valid(human_payload) THEN len(json_keys(human_payload)) > 0 END
    WINDOW entity AS (PARTITION BY customer_id, tenant_id, entity_type, entity_id ORDER BY change_id)
),
fields AS (
    SELECT *, unnest(list_distinct(json_keys(human_payload) || json_keys(previous_payload))) AS field
    FROM displayed WHERE previous_change_id IS NOT NULL
)
SELECT customer_id, tenant_id, change_id, field, entity_type, entity_id, previous_change_id,
    previous_payload ->> ('/' || field) AS old_value, human_payload ->> ('/' || field) AS new_value
FROM fields WHERE old_value IS DISTINCT FROM new_value
