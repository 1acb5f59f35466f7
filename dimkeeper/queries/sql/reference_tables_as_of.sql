WITH earlier AS (
    SELECT dimension, customer_id, entity_id,
        last(name ORDER BY cycle_id NULLS FIRST, page_id) FILTER (kind <> 'tombstone') AS name,
        last(flag ORDER BY cycle_id NULLS FIRST, page_id) AS is_deleted
    FROM writes ANTI JOIN (FROM change_pages WHERE fetched_at >= TIMESTAMPTZ '2026-03-16T00:00:00Z') USING (cycle_id)
    WHERE merge = 'stream' GROUP BY ALL
)
SELECT earlier.*, earlier.name <> merged.name OR earlier.is_deleted <> merged.is_deleted AS changed_since
FROM earlier JOIN merged USING (dimension, customer_id, entity_id) WHERE merge = 'stream' AND earlier.name IS NOT NULL
