-- The dim_date table.
SELECT * FROM dim_date
