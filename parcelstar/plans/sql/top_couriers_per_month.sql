-- The five couriers with most services in each month.
SELECT year, month, CAST(rk AS INTEGER) AS rank, courier_id, courier_name, total_services FROM (
  SELECT d.year, d.month, c.courier_id, c.courier_name, count(DISTINCT f.service_id) AS total_services,
         row_number() OVER (PARTITION BY d.year, d.month
                            ORDER BY count(DISTINCT f.service_id) DESC, c.courier_id) AS rk
  FROM fact_state_change f JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_courier c ON f.courier_key = c.courier_key
  GROUP BY d.year, d.month, c.courier_id, c.courier_name)
WHERE rk <= 5
