-- Each client's three sites with most services.
SELECT client_name, CAST(rk AS INTEGER) AS rank, site_name, total_services FROM (
  SELECT c.client_name, s.site_name, count(DISTINCT f.service_id) AS total_services,
         row_number() OVER (PARTITION BY c.client_name
                            ORDER BY count(DISTINCT f.service_id) DESC, s.site_name ASC NULLS LAST) AS rk
  FROM fact_state_change f JOIN dim_site s ON f.origin_site_key = s.site_key
  JOIN dim_client c ON s.client_key = c.client_key
  GROUP BY c.client_name, s.site_name)
WHERE rk <= 3
