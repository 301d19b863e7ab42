-- Distinct events failing a check, with the first failed check.
SELECT event_id, service_id, event_time,
       CASE WHEN service_id NOT IN (SELECT service_id FROM services) THEN 'unknown_service'
            WHEN event_date IS NULL THEN 'missing_date'
            WHEN NOT regexp_full_match(COALESCE(event_time, ''),
                   '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN 'invalid_time'
            ELSE 'unknown_state' END AS reason
FROM events_unique e
WHERE service_id NOT IN (SELECT service_id FROM services) OR event_date IS NULL
   OR NOT regexp_full_match(COALESCE(event_time, ''),
          '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
   OR state_id NOT IN (SELECT code FROM codes WHERE catalog = 'state')
