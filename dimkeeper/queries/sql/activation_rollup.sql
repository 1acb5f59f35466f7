WITH rollouts AS (
    SELECT customer_id, tenant_id, activation_id, count(*) FILTER (entity_type = 'ACTIVATION') AS attempts,
        count(*) FILTER (entity_type <> 'ACTIVATION') AS changes,
        coalesce(list_sort(list(DISTINCT entity_type) FILTER (entity_type <> 'ACTIVATION')), []) AS changed_types,
        arg_max(struct_pack(changed_at, m), change_id) FILTER (entity_type = 'ACTIVATION') AS attempt
    FROM payloads WHERE logged AND activation_id IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (attempt, announced), attempt.changed_at AS activated_at,
    TRY_CAST(regexp_extract(attempt.m ->> 'isForced', '^\w+$') AS BOOLEAN) AS is_forced,
    CASE WHEN attempts > 0 THEN [kind FOR kind IN changed_types IF NOT list_contains(announced, kind)] END AS unlisted_types
FROM (SELECT *, coalesce(attempt.m ->> '$.modifiedTypes[*]', []) AS announced FROM rollouts)
