-- Per courier: services, completions, mean delivery hours, services with incidents.
SELECT c.courier_id, c.courier_name, c.vehicle_type, count(DISTINCT f.service_id) AS services,
       count(DISTINCT f.service_id) FILTER (WHERE s.state_name = 'Terminado completo') AS finished_services,
       (SELECT avg(dl.hours) FROM delivered dl WHERE dl.service_id IN
          (SELECT service_id FROM fact_state_change g WHERE g.courier_key = c.courier_key)) AS avg_delivery_hours,
       count(DISTINCT f.service_id) FILTER (WHERE f.incident_key <> 1) AS incident_services
FROM fact_state_change f JOIN dim_courier c ON f.courier_key = c.courier_key
LEFT JOIN dim_state s ON f.state_key = s.state_key
GROUP BY c.courier_key, c.courier_id, c.courier_name, c.vehicle_type
