SELECT * EXCLUDE (fetched_at), (row_number() OVER (PARTITION BY page_id ORDER BY seq NULLS LAST, position))::INT AS seq_rank
FROM registry_entries
