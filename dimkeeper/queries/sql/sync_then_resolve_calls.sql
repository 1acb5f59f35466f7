WITH referred AS (
    UNPIVOT (
        SELECT customer_id, tenant_id AS tenant, user_id AS "user", workspace_id AS workspace, model_id AS model,
            mcp_tool_id AS mcp_tool
        FROM calls
    ) ON tenant, "user", workspace, model, mcp_tool INTO NAME dimension VALUE entity_id
),
owned AS (SELECT *, CASE WHEN dimension NOT IN ('model', 'mcp_tool') THEN customer_id END AS owner FROM referred)
SELECT r.customer_id, r.dimension, count(*) AS calls, count(*) - count(old.name) AS unresolved_before,
    count(*) - count(new.name) AS unresolved_after, count(DISTINCT r.entity_id) FILTER (new.name IS NULL) AS missing_ids
FROM owned AS r
LEFT JOIN stored_rows AS old
    ON old.dimension = r.dimension AND old.entity_id = r.entity_id AND old.customer_id IS NOT DISTINCT FROM r.owner
LEFT JOIN (FROM merged WHERE merge <> 'replay') AS new
    ON new.dimension = r.dimension AND new.entity_id = r.entity_id AND new.customer_id IS NOT DISTINCT FROM r.owner
GROUP BY ALL
