SELECT *, (poison + inert + keyless_tombstones) / events AS bad_share
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, fetched_at, 'UTC') AS hour_start, dimension, count(*) AS events,
        count(*) FILTER (kind = 'poison') AS poison, count(*) FILTER (kind = 'inert') AS inert,
        count(*) FILTER (kind = 'tombstone' AND entity_id IS NULL) AS keyless_tombstones
    FROM page_events GROUP BY ALL
)
