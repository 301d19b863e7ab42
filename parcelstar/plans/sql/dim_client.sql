-- The dim_client table.
SELECT * FROM dim_client
