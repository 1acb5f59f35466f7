SELECT * EXCLUDE (first_moved_cycle_id) FROM final_cursors
