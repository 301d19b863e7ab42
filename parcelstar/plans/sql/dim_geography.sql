-- The dim_geography table.
SELECT * FROM dim_geography
