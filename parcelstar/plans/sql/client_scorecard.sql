-- Per client: services, completions, mean delivery hours, services with incidents.
SELECT c.client_id, c.client_name, count(DISTINCT f.service_id) AS services,
       count(DISTINCT f.service_id) FILTER (WHERE s.state_name = 'Terminado completo') AS finished_services,
       (SELECT avg(dl.hours) FROM delivered dl WHERE dl.service_id IN
          (SELECT service_id FROM fact_state_change g WHERE g.client_key = c.client_key)) AS avg_delivery_hours,
       count(DISTINCT f.service_id) FILTER (WHERE f.incident_key <> 1) AS incident_services
FROM fact_state_change f JOIN dim_client c ON f.client_key = c.client_key
LEFT JOIN dim_state s ON f.state_key = s.state_key
GROUP BY c.client_key, c.client_id, c.client_name
