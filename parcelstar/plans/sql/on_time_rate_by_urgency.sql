-- Share of kept deliveries within the promise of their urgency category.
WITH k AS (
  SELECT d.*, u.urgency_category FROM delivered d
  JOIN (SELECT DISTINCT service_id, urgency_key FROM fact_state_change) f ON f.service_id = d.service_id
  JOIN dim_urgency u ON f.urgency_key = u.urgency_key
)
SELECT urgency_category, count(*) AS services,
       count(*) FILTER (WHERE CASE urgency_category WHEN 'Alta' THEN micros <= 3600000000
                                                  WHEN 'Media' THEN micros <= 3 * CAST(3600000000 AS BIGINT)
                                                  ELSE CAST(end_ts AS DATE) = CAST(start_ts AS DATE) END)
         AS on_time_services,
       100.0 * count(*) FILTER (WHERE CASE urgency_category WHEN 'Alta' THEN micros <= 3600000000
                                                  WHEN 'Media' THEN micros <= 3 * CAST(3600000000 AS BIGINT)
                                                  ELSE CAST(end_ts AS DATE) = CAST(start_ts AS DATE) END)
         / count(*) AS on_time_pct
FROM k GROUP BY urgency_category
