WITH second_pass AS (
    SELECT *, last_value(CASE WHEN kind <> 'tombstone' THEN name END IGNORE NULLS) OVER same_row AS held,
        row_number() OVER same_row AS step
    FROM (
        SELECT dimension, customer_id, entity_id, name, 'stored' AS kind, flag FROM merged WHERE merge = 'stream'
        UNION ALL BY NAME FROM writes WHERE merge = 'stream' AND kind <> 'stored'
    )
    WINDOW same_row AS (PARTITION BY dimension, customer_id, entity_id ORDER BY cycle_id NULLS FIRST, page_id)
),
compared AS (
    SELECT *, lag(held) OVER same_row AS held_before, lag(flag) OVER same_row AS flag_before,
        first_value(held) OVER same_row AS first_held, first_value(flag) OVER same_row AS first_flag,
        lead(step) OVER same_row IS NULL AS is_last
    FROM second_pass WHERE held IS NOT NULL
    WINDOW same_row AS (PARTITION BY dimension, customer_id, entity_id ORDER BY step)
)
SELECT customer_id, dimension, count(*) FILTER (is_last) AS row_count, count(*) FILTER (is_last AND flag) AS flagged_rows,
    count(*) FILTER (kind = 'upsert' AND held_before IS NULL) AS replay_inserted,
    count(*) FILTER (kind = 'upsert' AND (flag_before OR held <> held_before)) AS replay_updated,
    count(*) FILTER (kind = 'tombstone' AND NOT flag_before) AS replay_deleted,
    count(*) FILTER (is_last AND (held <> first_held OR flag <> first_flag)) AS differing_rows
FROM compared GROUP BY ALL
