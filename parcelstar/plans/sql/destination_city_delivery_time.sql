-- Kept deliveries per destination city and urgency category: count, mean hours and nearest-rank
-- median and 90th percentile; unknown cities and categories stay as NULL groups.
WITH a AS (
  SELECT service_id, max(destination_geography_key) AS geography_key, max(urgency_key) AS urgency_key
  FROM fact_state_change GROUP BY service_id
), k AS (
  SELECT g.city_id, g.city, g.department, u.urgency_category, d.micros
  FROM delivered d JOIN a ON a.service_id = d.service_id
  LEFT JOIN dim_geography g ON g.geography_key = a.geography_key
  LEFT JOIN dim_urgency u ON u.urgency_key = a.urgency_key
), r AS (
  SELECT *, row_number() OVER (PARTITION BY city_id, city, department, urgency_category ORDER BY micros) AS rn,
         count(*) OVER (PARTITION BY city_id, city, department, urgency_category) AS n
  FROM k
)
SELECT city_id, city, department, urgency_category, count(*) AS services,
       sum(micros) / count(*) / 3600000000.0 AS avg_hours,
       min(micros) FILTER (WHERE rn >= ceil(CAST(0.5 AS DECIMAL(12,6)) * n)) / 3600000000.0 AS p50_hours,
       min(micros) FILTER (WHERE rn >= ceil(CAST(0.9 AS DECIMAL(12,6)) * n)) / 3600000000.0 AS p90_hours
FROM r GROUP BY city_id, city, department, urgency_category
