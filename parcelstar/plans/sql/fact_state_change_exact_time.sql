-- The fact_state_change_exact_time table.
SELECT * FROM fact_state_change_exact_time
