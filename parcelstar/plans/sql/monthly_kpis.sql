-- Monthly operations summary.
SELECT d.year, d.month, count(DISTINCT f.service_id) AS services,
       count(DISTINCT f.service_id) FILTER (WHERE s.state_name = 'Iniciado') AS started_services,
       count(DISTINCT f.service_id) FILTER (WHERE s.state_name = 'Terminado completo') AS finished_services,
       count(DISTINCT f.courier_key) FILTER (WHERE f.courier_key IN (SELECT courier_key FROM dim_courier))
         AS active_couriers,
       count(DISTINCT f.client_key) AS active_clients, count(*) AS state_changes
FROM fact_state_change f JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_state s ON f.state_key = s.state_key
GROUP BY d.year, d.month
