WITH gaps AS (
    FROM change_answers WHERE survives AND verdict = 'gone'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cycle_id DESC, page_id DESC) = 1
)
SELECT dimension, customer_id, entity_id, name, gaps.page_id AS gap_page_id, merged.page_id AS last_seen_page_id
FROM merged JOIN gaps USING (customer_id)
WHERE merge = 'stream' AND NOT is_deleted
    AND (merged.page_id IS NULL OR (merged.cycle_id, merged.page_id) < (gaps.cycle_id, gaps.page_id))
