-- Distinct events that pass every check, typed, with the arrival delay in whole seconds.
WITH c AS (
  SELECT e.*, regexp_full_match(COALESCE(e.event_time, ''),
           '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') AS ok_time
  FROM events_unique e
  WHERE e.service_id IN (SELECT service_id FROM services) AND e.event_date IS NOT NULL
    AND e.state_id IN (SELECT code FROM codes WHERE catalog = 'state')
), t AS (
  SELECT *, CAST(CAST(event_date AS VARCHAR) || ' ' || event_time AS TIMESTAMP) AS state_ts FROM c WHERE ok_time
)
SELECT event_id, service_id, state_id, state_ts, recorded_at, channel,
       CAST(floor(date_diff('microsecond', state_ts, recorded_at) / 1000000.0) AS BIGINT) AS arrival_seconds
FROM t
