SELECT page_id, member_name, dimension, customer_id, entity_id, name, parent_id, kind FROM members
