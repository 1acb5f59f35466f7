SELECT endpoint, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS pages, count(DISTINCT cycle_id) AS cycles,
    count(*) FILTER (status = 200) AS ok_pages, count(*) - count(body) AS null_bodies,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, min(page_id) AS first_page_id, max(page_id) AS last_page_id
FROM landed GROUP BY ALL
