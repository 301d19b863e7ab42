-- Per event day: valid events, those arriving over an hour late, and the longest delay.
WITH s AS (
  SELECT CAST(CAST(event_date AS VARCHAR) || ' ' || event_time AS TIMESTAMP) AS state_ts, recorded_at
  FROM events_unique
  WHERE service_id IN (SELECT service_id FROM services) AND event_date IS NOT NULL
    AND regexp_full_match(COALESCE(event_time, ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
    AND state_id IN (SELECT code FROM codes WHERE catalog = 'state')
), a AS (
  SELECT state_ts, CAST(floor(date_diff('microsecond', state_ts, recorded_at) / 1000000.0) AS BIGINT) AS arrival
  FROM s
)
SELECT CAST(state_ts AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE arrival > 3600) AS late_events, max(arrival) AS max_arrival_seconds
FROM a GROUP BY 1
