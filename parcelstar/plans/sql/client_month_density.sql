-- How full the client-by-month grid is.
WITH g AS (
  SELECT n.client_name, m.year, m.month, COALESCE(c.total_services, 0) AS total_services
  FROM (SELECT DISTINCT client_name FROM dim_client WHERE client_name IS NOT NULL) n
  CROSS JOIN (SELECT DISTINCT d.year, d.month FROM fact_state_change f
              JOIN dim_date d ON f.date_key = d.date_key) m
  LEFT JOIN (SELECT c.client_name, d.year, d.month, count(DISTINCT f.service_id) AS total_services
             FROM fact_state_change f JOIN dim_date d ON f.date_key = d.date_key
             JOIN dim_client c ON f.client_key = c.client_key
             GROUP BY c.client_name, d.year, d.month) c
    ON c.client_name = n.client_name AND c.year = m.year AND c.month = m.month
)
SELECT count(DISTINCT client_name) AS clients, count(DISTINCT (year, month)) AS months,
       count(DISTINCT client_name) * count(DISTINCT (year, month)) AS cells,
       count(*) FILTER (WHERE total_services > 0) AS active_cells,
       CASE WHEN count(DISTINCT client_name) * count(DISTINCT (year, month)) > 0
            THEN 100.0 * count(*) FILTER (WHERE total_services > 0)
                 / (count(DISTINCT client_name) * count(DISTINCT (year, month))) END AS density_pct
FROM g
