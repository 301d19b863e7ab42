-- Every client name crossed with every month that has facts, zero-filled.
SELECT n.client_name, m.year, m.month, m.month_name, COALESCE(c.total_services, 0) AS total_services
FROM (SELECT DISTINCT client_name FROM dim_client) n
CROSS JOIN (SELECT DISTINCT d.year, d.month, d.month_name FROM fact_state_change f
            JOIN dim_date d ON f.date_key = d.date_key) m
LEFT JOIN (SELECT c.client_name, d.year, d.month, count(DISTINCT f.service_id) AS total_services
           FROM fact_state_change f JOIN dim_date d ON f.date_key = d.date_key
           JOIN dim_client c ON f.client_key = c.client_key
           GROUP BY c.client_name, d.year, d.month) c
  ON c.client_name IS NOT DISTINCT FROM n.client_name AND c.year = m.year AND c.month = m.month
