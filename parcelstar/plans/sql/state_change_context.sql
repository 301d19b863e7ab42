-- The state_change_context table.
SELECT * FROM state_change_context
