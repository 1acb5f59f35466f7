SELECT cycle_id, customer_id, tenant_id, count(*) AS pages, coalesce(sum(items), 0)::BIGINT AS entries,
    count(*) FILTER (items >= 1000) AS full_pages, arg_min(request_offset, page_id) AS first_offset,
    count(*) FILTER (request_offset <> previous_end) AS chain_breaks, arg_max(reason, page_id) AS stop_reason
FROM (
    SELECT *, lag(end_offset) OVER pull AS previous_end, CASE
        WHEN failed THEN 'failed'
        WHEN verdict = 'gone' THEN 'gone'
        WHEN end_offset = request_offset THEN 'no_progress'
        WHEN sent_more IS NOT TRUE THEN 'complete'
        WHEN row_number() OVER pull >= 10000 THEN 'page_cap'
        ELSE 'unfinished' END AS reason
    FROM change_answers WINDOW pull AS (PARTITION BY cycle_id, customer_id, tenant_id ORDER BY page_id)
)
GROUP BY ALL
