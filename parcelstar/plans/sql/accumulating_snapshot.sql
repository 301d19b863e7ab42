-- First time each service reached each state.
SELECT f.service_id,
       min(f.state_ts) FILTER (WHERE s.state_order = 1) AS initiated_ts,
       min(f.state_ts) FILTER (WHERE s.state_order = 2) AS assigned_ts,
       min(f.state_ts) FILTER (WHERE s.state_order = 3) AS picked_up_ts,
       min(f.state_ts) FILTER (WHERE s.state_order = 4) AS delivered_ts,
       min(f.state_ts) FILTER (WHERE s.state_order = 5) AS completed_ts,
       count(*) AS state_changes
FROM fact_state_change f LEFT JOIN dim_state s ON f.state_key = s.state_key
GROUP BY f.service_id
