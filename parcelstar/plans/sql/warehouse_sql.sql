-- The default ad-hoc statement over the star schema: distinct services per month.
SELECT d.year, d.month, d.month_name, count(DISTINCT f.service_id) AS total_services
FROM fact_state_change f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month, d.month_name
