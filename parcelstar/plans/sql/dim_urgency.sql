-- The dim_urgency table.
SELECT * FROM dim_urgency
