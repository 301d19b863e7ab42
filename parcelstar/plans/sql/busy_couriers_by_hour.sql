-- Distinct couriers at work (non-initial changes) per hour.
SELECT t.hour, count(DISTINCT f.courier_key) AS couriers, count(DISTINCT f.service_id) AS services
FROM fact_state_change f JOIN dim_state s ON f.state_key = s.state_key
JOIN dim_time t ON f.time_key = t.time_key
JOIN dim_courier c ON f.courier_key = c.courier_key
WHERE s.state_name <> 'Iniciado'
GROUP BY t.hour
