-- Distinct services per part of the day of their Iniciado change.
SELECT t.day_part, count(DISTINCT f.service_id) AS total_services
FROM fact_state_change f JOIN dim_state s ON f.state_key = s.state_key
JOIN dim_time t ON f.time_key = t.time_key
WHERE s.state_name = 'Iniciado'
GROUP BY t.day_part
