SELECT customer_id, group_id, user_id, is_deleted, revivals FROM memberships
