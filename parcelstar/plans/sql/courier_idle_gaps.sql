-- Per courier and day: gaps between being through with all services assigned before and the next
-- assignment (both on the same day), and assignments taken while one of them was going on.
WITH s AS (
  SELECT f.courier_key, f.service_id,
         min(f.state_ts) FILTER (WHERE st.state_order = 2) AS assigned_ts,
         coalesce(min(f.state_ts) FILTER (WHERE st.state_name = 'Terminado completo'),
                  CAST(CAST(max(f.state_ts) AS DATE) + 1 AS TIMESTAMP)) AS completed_ts
  FROM fact_state_change f JOIN dim_state st ON f.state_key = st.state_key
  WHERE f.courier_key > 0
  GROUP BY f.courier_key, f.service_id
), p AS (
  SELECT *, max(completed_ts) OVER (PARTITION BY courier_key ORDER BY assigned_ts, service_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_completed_ts
  FROM s WHERE assigned_ts IS NOT NULL
), g AS (
  SELECT courier_key, CAST(assigned_ts AS DATE) AS full_date,
         date_diff('microsecond', prev_completed_ts, assigned_ts) AS gap
  FROM p
  WHERE prev_completed_ts > assigned_ts OR CAST(prev_completed_ts AS DATE) = CAST(assigned_ts AS DATE)
)
SELECT c.courier_id, g.full_date,
       count(*) FILTER (WHERE gap >= 0) AS idle_gaps,
       sum(gap) FILTER (WHERE gap >= 0) / 3600000000.0 AS total_idle_hours,
       sum(gap) FILTER (WHERE gap >= 0) / count(*) FILTER (WHERE gap >= 0) / 3600000000.0 AS avg_idle_hours,
       max(gap) FILTER (WHERE gap >= 0) / 3600000000.0 AS max_idle_hours,
       count(*) FILTER (WHERE gap < 0) AS overlapping_assignments
FROM g JOIN dim_courier c ON c.courier_key = g.courier_key
GROUP BY c.courier_id, g.full_date
