-- Each service's last state in (rank, time with NULL first, key) order.
SELECT service_id, state_name, state_ts, finished FROM (
  SELECT service_id, state_name, state_ts,
         bool_or(state_name = 'Terminado completo') OVER (PARTITION BY service_id) AS finished,
         row_number() OVER (PARTITION BY service_id
                            ORDER BY state_order DESC, state_ts DESC NULLS LAST,
                                     state_change_key DESC) AS rn
  FROM fact_named)
WHERE rn = 1
