-- The fact_state_change table.
SELECT * FROM fact_state_change
