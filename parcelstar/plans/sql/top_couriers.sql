-- The 15 courier names with most distinct services.
SELECT c.courier_name, count(DISTINCT f.service_id) AS total_services
FROM fact_state_change f JOIN dim_courier c ON f.courier_key = c.courier_key
GROUP BY c.courier_name
ORDER BY total_services DESC, c.courier_name ASC NULLS LAST
LIMIT 15
