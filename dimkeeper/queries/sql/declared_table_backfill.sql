WITH rule_events AS (
    SELECT *, TRY_CAST(regexp_extract(m ->> 'priority', '^[+-]?\d+$') AS BIGINT) AS priority,
        TRY_CAST(regexp_extract(m ->> 'action', '^[+-]?\d+$') AS BIGINT) AS rule_action
    FROM routed WHERE (logged OR survives) AND entity_type = 'RULE' AND entity_id IS NOT NULL
    QUALIFY logged
        OR row_number() OVER (PARTITION BY page_id, entity_id ORDER BY change_id DESC NULLS LAST, position DESC) = 1
),
rule_writes AS (
    SELECT *, row_number() OVER (ORDER BY cycle_id NULLS FIRST, page_id, log_time NULLS FIRST, tenant_id, change_id) AS turn
    FROM rule_events
    WHERE deletes OR action IS NOT NULL
        AND name IS NOT NULL AND rule_type IS NOT NULL AND priority IS NOT NULL AND rule_action IS NOT NULL
),
rules AS (
    SELECT customer_id, entity_id AS rule_id, arg_max(deletes, turn) AS is_deleted,
        arg_max(struct_pack(name, rule_type, priority, rule_action), turn) FILTER (NOT deletes) AS kept,
        IF(bool_or(logged AND NOT deletes), 'audit', 'stream') AS origin
    FROM rule_writes GROUP BY customer_id, entity_id
)
SELECT customer_id, rule_id, kept.*, is_deleted, origin FROM rules WHERE kept IS NOT NULL
