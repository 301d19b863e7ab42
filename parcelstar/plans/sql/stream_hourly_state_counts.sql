-- Valid distinct events per hour of event time and state name.
WITH s AS (
  SELECT e.event_id, CAST(CAST(e.event_date AS VARCHAR) || ' ' || e.event_time AS TIMESTAMP) AS state_ts, c.name AS state_name
  FROM events_unique e JOIN codes c ON c.catalog = 'state' AND c.code = e.state_id
  WHERE e.service_id IN (SELECT service_id FROM services) AND e.event_date IS NOT NULL
    AND regexp_full_match(COALESCE(e.event_time, ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
)
SELECT date_trunc('hour', state_ts) AS hour_start, state_name, count(DISTINCT event_id) AS events
FROM s GROUP BY 1, 2
