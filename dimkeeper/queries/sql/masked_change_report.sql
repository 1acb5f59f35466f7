WITH masked AS (
    SELECT page_id, dimension, entity_id, good.customer_id, good.cycle_id, winner.change_id AS winner_change_id,
        good.change_id AS masked_change_id, good.kind AS masked_kind,
        CASE WHEN good.kind = 'upsert' THEN good.name END AS masked_name
    FROM page_events AS winner JOIN page_events AS good USING (page_id, dimension, entity_id)
    WHERE winner.survives AND winner.wins AND winner.kind IN ('poison', 'inert') AND good.kind IN ('upsert', 'tombstone')
    QUALIFY row_number() OVER (
        PARTITION BY page_id, dimension, entity_id ORDER BY good.change_id DESC NULLS LAST, good.position DESC) = 1
)
SELECT * EXCLUDE (cycle_id), EXISTS (
    FROM stream_writes AS w
    WHERE w.dimension = masked.dimension AND w.customer_id = masked.customer_id AND w.entity_id = masked.entity_id
        AND (w.cycle_id, w.page_id) > (masked.cycle_id, masked.page_id)) AS superseded_later
FROM masked
