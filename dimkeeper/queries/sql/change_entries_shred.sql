SELECT * EXCLUDE (cycle_id, fetched_at, survives) FROM change_entries
