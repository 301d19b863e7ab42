-- Distinct services with any state change per calendar month.
SELECT d.year, d.month, d.month_name, d.month_name || ' ' || CAST(d.year AS VARCHAR) AS label,
       count(DISTINCT f.service_id) AS total_services
FROM fact_state_change f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month, d.month_name
