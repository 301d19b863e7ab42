-- The dim_state table.
SELECT * FROM dim_state
