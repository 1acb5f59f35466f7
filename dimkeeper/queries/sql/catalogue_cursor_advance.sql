WITH offers AS (
    SELECT *, CASE WHEN items > 0 THEN started_at - INTERVAL 60 SECONDS END AS offered,
        TRY_CAST(regexp_extract(next_updated_since, '^[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-][\d:]{2,5})$') AS TIMESTAMPTZ) AS saved
    FROM lists LEFT JOIN catalogue_cursors USING (object_type) WHERE accepted AND dimension <> 'tenant'
),
tracked AS (
    SELECT *, greatest(saved, max(offered) OVER (
        PARTITION BY object_type ORDER BY cycle_id, page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS since
    FROM offers
)
SELECT page_id, object_type, IF(since IS NULL, 'snapshot', 'delta') AS mode, since AS updated_since, items AS members,
    greatest(since, offered) AS next_updated_since
FROM tracked
