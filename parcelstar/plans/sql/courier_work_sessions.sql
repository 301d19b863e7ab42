-- Couriers' runs of non-initial changes with no pause over 60 minutes.
WITH r AS (
  SELECT c.courier_id, f.service_id, f.state_ts, f.state_change_key
  FROM fact_state_change f JOIN dim_state s ON f.state_key = s.state_key
  JOIN dim_courier c ON f.courier_key = c.courier_key
  WHERE f.state_ts IS NOT NULL AND s.state_name <> 'Iniciado'
), g AS (
  SELECT *, CASE WHEN lag(state_ts) OVER w IS NULL
                   OR date_diff('microsecond', lag(state_ts) OVER w, state_ts) > 60 * CAST(60000000 AS BIGINT)
                 THEN 1 ELSE 0 END AS new_session
  FROM r WINDOW w AS (PARTITION BY courier_id ORDER BY state_ts, state_change_key)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY courier_id ORDER BY state_ts, state_change_key
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT courier_id, min(state_ts) AS session_start, max(state_ts) AS session_end,
       count(*) AS state_changes, count(DISTINCT service_id) AS services
FROM s GROUP BY courier_id, sid
