WITH ids AS (
    SELECT customer_id, tenant_id, change_id, count(*) AS sent, count(*) FILTER (NOT survives) AS lost
    FROM change_entries WHERE change_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, tenant_id, sum(sent)::BIGINT AS deliveries, count(*) AS distinct_ids, max(sent) AS max_deliveries,
    sum(lost)::BIGINT AS discarded, count(*) FILTER (lost = sent) AS only_discarded, count(action) AS already_audited
FROM ids LEFT JOIN audit_entries USING (customer_id, tenant_id, change_id) GROUP BY ALL
