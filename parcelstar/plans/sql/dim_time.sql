-- The dim_time table.
SELECT * FROM dim_time
