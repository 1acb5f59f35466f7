SELECT cycle_id, revision, saved_before, revision IS NULL OR revision IS DISTINCT FROM saved_before AS gate_open,
    CASE WHEN revision IS NOT NULL AND is_clean THEN revision ELSE saved_before END AS saved_after
FROM gate
