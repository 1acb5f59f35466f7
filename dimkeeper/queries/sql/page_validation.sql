SELECT endpoint, page_id, cycle_id, verdict, items,
    CASE WHEN readable AND endpoint <> 'list' THEN coalesce(sent_offset, request_offset) END AS next_offset,
    CASE WHEN readable AND endpoint <> 'list' THEN coalesce(sent_more, false) END AS has_more
FROM judged
