-- The dim_incident table.
SELECT * FROM dim_incident
