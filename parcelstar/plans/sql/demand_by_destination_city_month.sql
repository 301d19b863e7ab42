-- Distinct services per destination city and month.
SELECT g.city_id, g.city, g.department, d.year, d.month, count(DISTINCT f.service_id) AS total_services
FROM fact_state_change f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_geography g ON f.destination_geography_key = g.geography_key
GROUP BY g.city_id, g.city, g.department, d.year, d.month
