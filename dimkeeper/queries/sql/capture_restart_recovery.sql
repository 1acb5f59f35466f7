SELECT customer_id, count(is_deleted) AS reference_rows, count(*) FILTER (is_deleted) AS flagged_rows,
    count(change_id) AS audit_rows, count(next_change_offset) AS cursor_rows,
    coalesce(sum(next_change_offset), 0)::BIGINT AS cursor_sum
FROM (
    SELECT customer_id, is_deleted FROM merged WHERE merge = 'stream'
    UNION ALL BY NAME SELECT customer_id, change_id FROM audit_log
    UNION ALL BY NAME SELECT customer_id, change_id FROM new_audit_rows
    UNION ALL BY NAME SELECT customer_id, next_change_offset FROM final_cursors
)
GROUP BY customer_id
