-- The 20 (client, site) name pairs with most distinct services.
SELECT c.client_name, s.site_name, s.site_name || ' (' || c.client_name || ')' AS label,
       count(DISTINCT f.service_id) AS total_services
FROM fact_state_change f JOIN dim_site s ON f.origin_site_key = s.site_key
JOIN dim_client c ON s.client_key = c.client_key
GROUP BY c.client_name, s.site_name
ORDER BY total_services DESC, c.client_name ASC NULLS LAST, s.site_name ASC NULLS LAST
LIMIT 20
