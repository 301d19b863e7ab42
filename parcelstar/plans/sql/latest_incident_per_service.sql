-- Each known service's latest incident and its incident count.
SELECT l.service_id, l.incident_id, l.incident_type_id, l.reported_at,
       CAST(l.incident_count AS BIGINT) AS incident_count
FROM latest_incident l WHERE l.service_id IN (SELECT service_id FROM services)
