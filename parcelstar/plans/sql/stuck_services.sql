-- Unfinished services idle for over 48 hours at 2026-01-01.
SELECT service_id, last_state, last_ts,
       date_diff('microsecond', last_ts, TIMESTAMP '2026-01-01 00:00:00') / 3600000000.0 AS idle_hours
FROM (
  SELECT service_id, state_name AS last_state,
         max(state_ts) OVER (PARTITION BY service_id) AS last_ts,
         bool_or(state_name = 'Terminado completo') OVER (PARTITION BY service_id) AS finished,
         row_number() OVER (PARTITION BY service_id
                            ORDER BY state_order DESC, state_ts DESC NULLS LAST,
                                     state_change_key DESC) AS rn
  FROM fact_named)
WHERE rn = 1 AND NOT finished AND last_ts IS NOT NULL AND last_ts < TIMESTAMP '2025-12-30 00:00:00'
