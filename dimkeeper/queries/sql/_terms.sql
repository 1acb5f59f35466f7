-- Definitions shared by the statements in this folder, written for plainness rather than speed.
WITH RECURSIVE

-- Pages and cycles

landed AS (
    SELECT 'registry' AS endpoint, * FROM registry_pages
    UNION ALL BY NAME SELECT 'changes' AS endpoint, * FROM change_pages
    UNION ALL BY NAME SELECT 'list' AS endpoint, *, started_at AS fetched_at FROM list_pages
),
bodies AS (
    SELECT *, body IS NULL OR regexp_full_match(body, '\s*') AS is_blank,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM landed
),
headers AS (
    SELECT *, TRY_CAST(regexp_extract(doc ->> 'nextOffset', '^[+-]?\d+$') AS BIGINT) AS sent_offset,
        TRY_CAST(regexp_extract(doc ->> 'hasMore', '^\w+$') AS BOOLEAN) AS sent_more
    FROM bodies
),
verdicts AS (
    SELECT *, CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status = 410 AND endpoint = 'changes' THEN 'gone'
        WHEN status <> 200 THEN 'bad_status'
        WHEN is_blank THEN 'blank'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN endpoint = 'list' THEN 'ok'
        WHEN (doc ->> 'nextOffset') IS NOT NULL AND sent_offset IS NULL THEN 'bad_header'
        WHEN (doc ->> 'hasMore') IS NOT NULL AND sent_more IS NULL THEN 'bad_header'
        ELSE 'ok' END AS verdict
    FROM headers
),
judged AS (
    SELECT * EXCLUDE (body), verdict IN ('ok', 'blank') AS readable, verdict NOT IN ('ok', 'blank', 'gone') AS failed,
        CASE WHEN readable THEN greatest(request_offset, sent_offset) END AS end_offset,
        CASE WHEN NOT readable THEN NULL
            WHEN endpoint = 'list' THEN coalesce(len(json_keys(doc)), 0)
            ELSE coalesce(json_array_length(doc, '$.entries')::BIGINT, 0) END AS items
    FROM verdicts
),
failed_cycles AS (SELECT DISTINCT cycle_id FROM judged WHERE failed AND endpoint <> 'list'),
spoiled_cycles AS (SELECT DISTINCT cycle_id FROM judged WHERE failed),
answers AS (SELECT *, cycle_id NOT IN (FROM failed_cycles) AS survives FROM judged),
change_answers AS (SELECT * EXCLUDE (doc) FROM answers WHERE endpoint = 'changes'),
elements AS (
    SELECT endpoint, page_id, cycle_id, customer_id, tenant_id, fetched_at, survives,
        (generate_subscripts(sent, 1) - 1)::INT AS position, unnest(sent) AS entry
    FROM (SELECT *, json_extract(doc, '$.entries[*]') AS sent FROM answers WHERE readable AND endpoint <> 'list')
),

-- The registry and cursors

registry_elements AS (
    SELECT page_id, position, cycle_id, fetched_at,
        TRY_CAST(regexp_extract(entry ->> 'customerId', '^[+-]?\d+$') AS BIGINT) AS customer_id,
        TRY_CAST(regexp_extract(entry ->> 'tenantId', '^[+-]?\d+$') AS BIGINT) AS tenant_id,
        TRY_CAST(regexp_extract(entry ->> 'seq', '^[+-]?\d+$') AS BIGINT) AS seq,
        coalesce(TRY_CAST(regexp_extract(entry ->> 'lastChangeId', '^[+-]?\d+$') AS BIGINT), 0) AS last_change_id
    FROM elements WHERE endpoint = 'registry'
),
registry_entries AS (FROM registry_elements WHERE customer_id IS NOT NULL AND tenant_id IS NOT NULL),
heads AS (SELECT customer_id, tenant_id, max(last_change_id) AS head FROM registry_entries GROUP BY ALL),
cycle_heads AS (SELECT cycle_id, customer_id, tenant_id, max(last_change_id) AS head FROM registry_entries GROUP BY ALL),
pulls AS (
    SELECT cycle_id, customer_id, tenant_id, head,
        CASE WHEN bool_or(verdict = 'gone') THEN head + 1 ELSE last(end_offset ORDER BY page_id) END AS pull_end
    FROM change_answers LEFT JOIN cycle_heads USING (cycle_id, customer_id, tenant_id)
    WHERE survives GROUP BY cycle_id, customer_id, tenant_id, head
),
cursor_moves AS (
    SELECT cycle_id, customer_id, tenant_id, pull_end
    FROM pulls LEFT JOIN change_cursors USING (customer_id, tenant_id)
    QUALIFY pull_end > greatest(coalesce(next_change_offset, 1), max(pull_end) OVER (
        PARTITION BY customer_id, tenant_id ORDER BY cycle_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
),
final_cursors AS (
    SELECT customer_id, tenant_id, saved.next_change_offset AS old_offset,
        coalesce(max(pull_end), saved.next_change_offset) AS next_change_offset, count(cycle_id) AS moves,
        min(cycle_id) AS first_moved_cycle_id, max(cycle_id) AS last_moved_cycle_id
    FROM cursor_moves FULL JOIN change_cursors AS saved USING (customer_id, tenant_id)
    GROUP BY 1, 2, 3
),

-- Change entries and audit entries

change_entries AS (
    SELECT page_id, position, cycle_id, customer_id, tenant_id, fetched_at, survives,
        TRY_CAST(regexp_extract(entry ->> 'id', '^[+-]?\d+$') AS BIGINT) AS change_id,
        entry ->> 'entityType' AS entity_type,
        TRY_CAST(regexp_extract(entry ->> 'entityId', '^[+-]?\d+$') AS BIGINT) AS entity_id,
        entry ->> 'action' AS action,
        TRY_CAST(regexp_extract(entry ->> 'activationId', '^[+-]?\d+$') AS BIGINT) AS activation_id,
        TRY_CAST(regexp_extract(entry ->> 'txnId', '^[+-]?\d+$') AS BIGINT) AS txn_id,
        TRY_CAST(regexp_extract(entry ->> 'changedAt', '^[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-][\d:]{2,5})$') AS TIMESTAMPTZ)
            AS changed_at,
        TRY_CAST(regexp_extract(entry ->> 'changedBy', '^[+-]?\d+$') AS BIGINT) AS changed_by,
        nullif((entry -> 'machine')::VARCHAR, 'null') AS machine_payload,
        nullif((entry -> 'human')::VARCHAR, 'null') AS human_payload
    FROM elements WHERE endpoint = 'changes'
),
audit_entries AS (
    SELECT *, max(changed_at) OVER (PARTITION BY customer_id, tenant_id ORDER BY change_id) AS log_time
    FROM (SELECT DISTINCT * FROM audit_log)
),
new_audit_rows AS (
    FROM change_entries ANTI JOIN audit_log USING (customer_id, tenant_id, change_id)
    WHERE survives AND change_id IS NOT NULL AND entity_type IS NOT NULL AND action IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY customer_id, tenant_id, change_id ORDER BY cycle_id, page_id) = 1
),
payloads AS (
    SELECT *, CASE WHEN json_valid(machine_payload) THEN machine_payload::JSON END AS m
    FROM (SELECT false AS logged, * FROM change_entries UNION ALL BY NAME SELECT true AS logged, * FROM audit_entries)
),
routed AS (
    SELECT * EXCLUDE (entity_id), entity_id AS envelope_id,
        coalesce(action = 'DELETE' OR (m ->> 'op') = 'delete'
            OR TRY_CAST(regexp_extract(m ->> 'isDeleted', '^\w+$') AS BOOLEAN), false) AS deletes,
        TRY_CAST(regexp_extract(m ->> 'ruleType', '^[+-]?\d+$') AS BIGINT) AS rule_type,
        CASE WHEN entity_type = 'WORKSPACE' THEN 'workspace'
            WHEN entity_type = 'USER' THEN 'user'
            WHEN entity_type = 'USERGROUP' THEN 'group'
            WHEN entity_type = 'RULE' AND rule_type IN (0, 1) THEN 'llm_access_rule'
            WHEN entity_type = 'RULE' AND rule_type IN (2, 3) THEN 'mcp_access_rule' END AS dimension,
        TRY_CAST(regexp_extract(coalesce(CASE entity_type
            WHEN 'WORKSPACE' THEN m ->> 'workspaceId'
            WHEN 'USER' THEN m ->> 'userId'
            WHEN 'USERGROUP' THEN coalesce(m ->> 'userGroupId', m ->> 'groupId')
            WHEN 'RULE' THEN m ->> 'ruleId'
            WHEN 'BUDGET' THEN m ->> 'budgetId' END, m ->> 'id'), '^[+-]?\d+$') AS BIGINT) AS entity_id,
        CASE entity_type
            WHEN 'WORKSPACE' THEN coalesce(m ->> 'workspaceName', m ->> 'name')
            WHEN 'USER' THEN coalesce(m ->> 'userName', m ->> 'email')
            WHEN 'USERGROUP' THEN coalesce(m ->> 'groupName', m ->> 'name')
            WHEN 'RULE' THEN m ->> 'name'
            WHEN 'BUDGET' THEN coalesce(m ->> 'budgetName', m ->> 'name') END AS name
    FROM payloads
),
classified AS (
    SELECT *, CASE WHEN dimension IS NULL THEN NULL WHEN deletes THEN 'tombstone' WHEN action IS NULL THEN 'inert'
        WHEN entity_id IS NULL OR name IS NULL THEN 'poison' ELSE 'upsert' END AS kind
    FROM routed
),
page_events AS (
    SELECT *, count(*) OVER same_key - 1 AS superseded,
        row_number() OVER (same_key ORDER BY change_id DESC NULLS LAST, position DESC) = 1 AS wins
    FROM classified WHERE NOT logged AND dimension IS NOT NULL
    WINDOW same_key AS (PARTITION BY page_id, dimension, entity_id)
),
stream_writes AS (FROM page_events WHERE survives AND wins AND entity_id IS NOT NULL AND kind IN ('upsert', 'tombstone')),
audit_writes AS (
    SELECT *, row_number() OVER (ORDER BY log_time NULLS FIRST, tenant_id, change_id, customer_id) AS turn
    FROM classified WHERE logged AND entity_id IS NOT NULL AND kind IN ('upsert', 'tombstone')
),
membership_writes AS (
    SELECT customer_id, cycle_id, page_id, deletes,
        TRY_CAST(regexp_extract(coalesce(m ->> 'userGroupId', m ->> 'groupId'), '^[+-]?\d+$') AS BIGINT) AS group_id,
        TRY_CAST(regexp_extract(m ->> 'userId', '^[+-]?\d+$') AS BIGINT) AS user_id
    FROM routed WHERE survives AND entity_type = 'MEMBERSHIP' AND group_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY (deletes OR action IS NOT NULL)
        AND row_number() OVER (PARTITION BY page_id, group_id, user_id ORDER BY change_id DESC NULLS LAST, position DESC) = 1
),
memberships AS (
    SELECT customer_id, group_id, user_id, last(deletes ORDER BY cycle_id, page_id) AS is_deleted,
        count(*) FILTER (NOT deletes AND after_delete AND existed) AS revivals
    FROM (
        SELECT *, lag(deletes) OVER link AS after_delete,
            bool_or(NOT deletes) OVER (link ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS existed
        FROM membership_writes WINDOW link AS (PARTITION BY customer_id, group_id, user_id ORDER BY cycle_id, page_id)
    )
    GROUP BY ALL HAVING bool_or(NOT deletes)
),

-- The gate and lists

revisions AS (
    SELECT cycle_id, cycle_id NOT IN (FROM spoiled_cycles) AS is_clean,
        arg_max(TRY_CAST(regexp_extract(doc ->> '$.globalCatalog.schemaRevision', '^[+-]?\d+$') AS BIGINT), page_id)
            AS revision
    FROM answers WHERE endpoint = 'registry' AND survives GROUP BY cycle_id
),
gate AS (
    SELECT *, coalesce(
        (SELECT arg_max(revision, cycle_id) FROM revisions AS earlier WHERE earlier.cycle_id < own.cycle_id AND is_clean),
        (SELECT max(schema_revision) FROM sync_marks)) AS saved_before
    FROM revisions AS own
),
list_types(object_type, dimension, key_field, parent_field) AS (VALUES
    ('providercatalogue', 'provider', 'providerCatalogueId', NULL),
    ('modelcatalogue', 'model', 'modelCatalogueId', 'providerCatalogueId'),
    ('mcpservercatalogue', 'mcp_server', 'mcpServerCatalogueId', NULL),
    ('mcptoolcatalogue', 'mcp_tool', 'mcpToolCatalogueId', 'mcpServerCatalogueId'),
    ('tenant', 'tenant', 'tenantId', NULL)
),
lists AS (
    SELECT *, cycle_id NOT IN (FROM spoiled_cycles)
        AND (dimension = 'tenant' OR cycle_id NOT IN (SELECT cycle_id FROM gate WHERE revision = saved_before)) AS accepted
    FROM judged JOIN list_types USING (object_type) WHERE readable
),
members AS (
    SELECT page_id, cycle_id, accepted, dimension, member.key AS member_name, member.value AS m,
        CASE WHEN dimension = 'tenant' THEN customer_id END AS customer_id,
        TRY_CAST(regexp_extract(member.value ->> key_field, '^[+-]?\d+$') AS BIGINT) AS entity_id,
        member.value ->> 'name' AS name,
        TRY_CAST(regexp_extract(member.value ->> parent_field, '^[+-]?\d+$') AS BIGINT) AS parent_id,
        CASE WHEN TRY_CAST(regexp_extract(member.value ->> 'isDeleted', '^\w+$') AS BOOLEAN) THEN 'tombstone'
            WHEN entity_id IS NULL OR name IS NULL OR parent_field IS NOT NULL AND parent_id IS NULL THEN 'poison'
            ELSE 'upsert' END AS kind
    FROM (
        SELECT * EXCLUDE (doc), {key: unnest(json_keys(doc)), value: unnest(json_extract(doc, '$.*'))} AS member
        FROM lists WHERE items > 0
    )
),
list_writes AS (
    FROM members WHERE accepted AND kind <> 'poison' AND entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id, entity_id ORDER BY member_name DESC) = 1
),

-- Merging. The three merges are told apart by `merge`: 'stream', 'list' and 'replay'.

catalogue AS (
    FROM stored_catalogue WHERE dimension IN ('provider', 'model', 'mcp_server', 'mcp_tool')
    QUALIFY row_number() OVER (
        PARTITION BY dimension, entity_id ORDER BY name DESC, parent_id DESC NULLS LAST, is_deleted DESC) = 1
),
entities AS (FROM stored_entities WHERE dimension IN ('workspace', 'user', 'group', 'llm_access_rule', 'mcp_access_rule')),
stored_rows AS (
    SELECT 'stream' AS merge, * FROM entities
    UNION ALL BY NAME
    SELECT 'list' AS merge, * REPLACE (CASE WHEN dimension IN ('model', 'mcp_tool') THEN parent_id END AS parent_id)
    FROM catalogue
    UNION ALL BY NAME
    SELECT 'list' AS merge, 'tenant' AS dimension, customer_id, tenant_id AS entity_id, name, is_deleted FROM stored_tenants
),
writes AS (
    SELECT * EXCLUDE (is_deleted), 'stored' AS kind, is_deleted AS flag FROM stored_rows
    UNION ALL BY NAME
    SELECT 'stream' AS merge, dimension, customer_id, entity_id, name, kind, kind = 'tombstone' AS flag,
        cycle_id, page_id, tenant_id, change_id
    FROM stream_writes
    UNION ALL BY NAME
    SELECT 'list' AS merge, dimension, customer_id, entity_id, name, parent_id, kind, kind = 'tombstone' AS flag,
        cycle_id, page_id
    FROM list_writes
    UNION ALL BY NAME
    SELECT 'replay' AS merge, dimension, customer_id, entity_id, name, kind, kind = 'tombstone' AS flag,
        turn, log_time, tenant_id, change_id
    FROM audit_writes
),
states AS (
    SELECT * EXCLUDE (name, parent_id), row_number() OVER same_row AS step,
        last_value(CASE WHEN kind <> 'tombstone' THEN {name: name, parent_id: parent_id} END IGNORE NULLS) OVER same_row
            AS held
    FROM writes
    WINDOW same_row AS (PARTITION BY merge, dimension, customer_id, entity_id ORDER BY cycle_id NULLS FIRST, page_id, turn)
),
steps AS (
    SELECT *, held.name AS name, held.parent_id AS parent_id, flag AS is_deleted, CASE
        WHEN kind = 'stored' OR held IS NULL THEN NULL
        WHEN held_before IS NULL THEN 'insert'
        WHEN held IS NOT DISTINCT FROM held_before AND flag = flag_before THEN NULL
        WHEN flag THEN 'delete' ELSE 'update' END AS transition
    FROM (
        SELECT *, lag(held) OVER same_row AS held_before, lag(flag) OVER same_row AS flag_before,
            lead(step) OVER same_row IS NULL AS is_last
        FROM states WINDOW same_row AS (PARTITION BY merge, dimension, customer_id, entity_id ORDER BY step)
    )
),
merged AS (FROM steps WHERE is_last AND held IS NOT NULL),

calls AS (SELECT DISTINCT * FROM gateway_calls)

