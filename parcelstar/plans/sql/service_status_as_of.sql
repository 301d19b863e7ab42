-- Each service's latest known state at 2025-06-30 23:59:59.999999.
WITH s AS (
  SELECT event_id, service_id, state_id,
         CAST(CAST(event_date AS VARCHAR) || ' ' || event_time AS TIMESTAMP) AS state_ts, recorded_at
  FROM events_unique
  WHERE service_id IN (SELECT service_id FROM services) AND event_date IS NOT NULL
    AND regexp_full_match(COALESCE(event_time, ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
    AND state_id IN (SELECT code FROM codes WHERE catalog = 'state')
)
SELECT s.service_id, s.state_id, c.name AS state_name, s.state_ts
FROM s LEFT JOIN codes c ON c.catalog = 'state' AND c.code = s.state_id
WHERE s.state_ts <= TIMESTAMP '2025-06-30 23:59:59.999999' AND s.recorded_at <= TIMESTAMP '2025-06-30 23:59:59.999999'
QUALIFY row_number() OVER (PARTITION BY s.service_id ORDER BY s.state_ts DESC, s.state_id DESC, s.event_id DESC) = 1
