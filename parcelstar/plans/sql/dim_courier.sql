-- The dim_courier table.
SELECT * FROM dim_courier
