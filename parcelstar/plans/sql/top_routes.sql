-- The ten busiest origin-city to destination-city routes.
SELECT o.city AS origin_city, d.city AS destination_city, count(DISTINCT f.service_id) AS total_services
FROM fact_state_change f JOIN dim_site s ON f.origin_site_key = s.site_key
JOIN dim_geography o ON s.geography_key = o.geography_key
JOIN dim_geography d ON f.destination_geography_key = d.geography_key
GROUP BY o.city, d.city
ORDER BY total_services DESC, origin_city, destination_city
LIMIT 10
