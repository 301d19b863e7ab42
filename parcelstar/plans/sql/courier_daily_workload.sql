-- Services and state changes per courier and day.
SELECT c.courier_id, d.full_date, count(DISTINCT f.service_id) AS services, count(*) AS state_changes
FROM fact_state_change f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_courier c ON f.courier_key = c.courier_key
GROUP BY c.courier_id, d.full_date
