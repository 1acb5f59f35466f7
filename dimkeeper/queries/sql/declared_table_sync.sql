WITH budget_events AS (
    SELECT customer_id, entity_id AS budget_id, cycle_id, page_id, deletes, action, name,
        TRY_CAST(regexp_extract(m ->> 'limitAmount', '^[+-]?[\d.]+([eE][+-]?\d+)?$') AS DECIMAL(12, 2)) AS limit_amount,
        CASE WHEN json_type(m, '$.modelIds') = 'ARRAY'
            THEN [TRY_CAST(regexp_extract(id, '^[+-]?\d+$') AS BIGINT) FOR id IN m ->> '$.modelIds[*]'] END AS model_ids,
        TRY_CAST(regexp_extract(m ->> 'expiresAt', '^[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-][\d:]{2,5})$') AS TIMESTAMPTZ)
            AS expires_at
    FROM routed WHERE survives AND entity_type = 'BUDGET' AND entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id, entity_id ORDER BY change_id DESC NULLS LAST, position DESC) = 1
),
budget_writes AS (
    SELECT *, CASE WHEN NOT deletes THEN struct_pack(name, limit_amount, model_ids, expires_at) END AS sent
    FROM budget_events
    WHERE deletes OR action IS NOT NULL
        AND name IS NOT NULL AND limit_amount IS NOT NULL AND model_ids IS NOT NULL AND expires_at IS NOT NULL
),
budget_steps AS (
    SELECT *, lag(deletes) OVER budget AS after_delete,
        last_value(sent IGNORE NULLS) OVER (budget ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM budget_writes WINDOW budget AS (PARTITION BY customer_id, budget_id ORDER BY cycle_id, page_id)
),
budgets AS (
    SELECT customer_id, budget_id, last(sent ORDER BY cycle_id, page_id) FILTER (NOT deletes) AS kept,
        last(deletes ORDER BY cycle_id, page_id) AS is_deleted,
        count(*) FILTER (NOT deletes AND held IS NOT NULL AND (after_delete OR sent IS DISTINCT FROM held)) AS updates
    FROM budget_steps GROUP BY ALL
)
SELECT customer_id, budget_id, kept.*, is_deleted, updates FROM budgets WHERE kept IS NOT NULL
