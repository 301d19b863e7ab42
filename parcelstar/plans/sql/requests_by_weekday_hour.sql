-- Distinct services by weekday and hour of their Iniciado change.
SELECT d.day_of_week, t.hour, count(DISTINCT f.service_id) AS total_services
FROM fact_state_change f JOIN dim_state s ON f.state_key = s.state_key
JOIN dim_date d ON f.date_key = d.date_key JOIN dim_time t ON f.time_key = t.time_key
WHERE s.state_name = 'Iniciado'
GROUP BY d.day_of_week, t.hour
