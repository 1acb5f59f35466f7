WITH faults AS (
    SELECT cycle_id, CASE WHEN endpoint = 'list' THEN 'catalogue' ELSE 'stream' END AS phase, endpoint,
        page_id AS failed_page_id, status
    FROM judged WHERE failed
    QUALIFY row_number() OVER (
        PARTITION BY cycle_id ORDER BY list_position(['registry', 'changes', 'list'], endpoint), page_id) = 1
)
SELECT *,
    (SELECT coalesce(sum(items), 0)::BIGINT FROM judged AS page
        WHERE page.cycle_id = faults.cycle_id AND page.endpoint = IF(phase = 'stream', 'changes', 'list')) AS discarded_items,
    (SELECT min(cycle_id) FROM registry_pages AS later
        WHERE later.cycle_id > faults.cycle_id AND later.cycle_id NOT IN (FROM failed_cycles)
            AND (phase = 'stream' OR later.cycle_id NOT IN (FROM spoiled_cycles))) AS recovered_cycle_id
FROM faults
