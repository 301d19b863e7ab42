-- Per service and reached state: first entry, first entry into the next reached state, hours.
WITH e AS (
  SELECT service_id, state_order, state_name, min(state_ts) AS entered_ts
  FROM fact_named GROUP BY service_id, state_order, state_name
)
SELECT service_id, state_name, entered_ts,
       lead(entered_ts) OVER (PARTITION BY service_id ORDER BY state_order) AS left_ts,
       date_diff('microsecond', entered_ts,
                 lead(entered_ts) OVER (PARTITION BY service_id ORDER BY state_order)) / 3600000000.0 AS hours
FROM e
