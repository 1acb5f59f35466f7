WITH decided AS (
    SELECT cycle_id, last(end_offset ORDER BY page_id) AS registry_end,
        (SELECT count(*) FROM registry_entries AS e WHERE e.cycle_id = polled.cycle_id) AS registry_rows
    FROM answers AS polled WHERE endpoint = 'registry' GROUP BY cycle_id
),
decisions AS (
    SELECT *, CASE
        WHEN cycle_id IN (FROM failed_cycles) THEN 'failed'
        WHEN registry_rows = 0 THEN 'idle'
        WHEN cycle_id IN (
            SELECT cycle_id FROM cursor_moves UNION SELECT cycle_id FROM new_audit_rows
            UNION SELECT cycle_id FROM steps WHERE merge = 'stream' AND transition IS NOT NULL) THEN 'changed'
        WHEN registry_rows >= 1000 THEN 'backlog'
        ELSE 'rolled_back' END AS decision
    FROM decided
)
SELECT cycle_id, registry_rows, decision, coalesce(
    last_value(CASE WHEN decision IN ('changed', 'backlog') THEN registry_end END IGNORE NULLS) OVER (ORDER BY cycle_id),
    (SELECT greatest(max(next_seq_offset), 1) FROM sync_marks)) AS next_seq_offset
FROM decisions
