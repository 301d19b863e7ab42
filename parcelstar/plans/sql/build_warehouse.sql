-- Rows stored per warehouse table.
SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS row_count
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time)
UNION ALL SELECT 'dim_client', (SELECT count(*) FROM dim_client)
UNION ALL SELECT 'dim_geography', (SELECT count(*) FROM dim_geography)
UNION ALL SELECT 'dim_site', (SELECT count(*) FROM dim_site)
UNION ALL SELECT 'dim_courier', (SELECT count(*) FROM dim_courier)
UNION ALL SELECT 'dim_urgency', (SELECT count(*) FROM dim_urgency)
UNION ALL SELECT 'dim_state', (SELECT count(*) FROM dim_state)
UNION ALL SELECT 'dim_incident', (SELECT count(*) FROM dim_incident)
UNION ALL SELECT 'fact_state_change', (SELECT count(*) FROM fact_state_change)
