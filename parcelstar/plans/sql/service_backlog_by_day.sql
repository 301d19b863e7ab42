-- Services standing in each unfinished state at the end of each day, and those stuck there.
WITH changes AS (
    SELECT f.service_id, f.state_ts, s.state_key,
           lead(f.state_ts) OVER (PARTITION BY f.service_id ORDER BY f.state_ts, s.state_order, f.state_change_key) AS next_ts
    FROM fact_state_change f JOIN dim_state s ON f.state_key = s.state_key
    WHERE f.state_ts IS NOT NULL)
SELECT d.full_date, s.state_key, s.state_name, count(c.service_id) AS services,
       count(c.service_id) FILTER (WHERE c.state_ts + INTERVAL 48 HOUR < d.full_date + INTERVAL 1 DAY) AS stuck_services
FROM dim_date d CROSS JOIN dim_state s
LEFT JOIN changes c ON c.state_key = s.state_key AND c.state_ts < d.full_date + INTERVAL 1 DAY
    AND (c.next_ts IS NULL OR c.next_ts >= d.full_date + INTERVAL 1 DAY)
WHERE s.state_name <> 'Terminado completo'
GROUP BY ALL
