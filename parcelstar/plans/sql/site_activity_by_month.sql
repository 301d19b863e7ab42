-- Distinct services per client site and month.
SELECT s.site_id, s.site_name, d.year, d.month, count(DISTINCT f.service_id) AS total_services
FROM fact_state_change f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_site s ON f.origin_site_key = s.site_key
GROUP BY s.site_id, s.site_name, d.year, d.month
