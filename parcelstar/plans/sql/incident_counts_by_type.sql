-- Incidents per type from the raw records.
SELECT i.incident_type_id, c.name AS incident_name, count(*) AS incidents, count(DISTINCT i.service_id) AS services
FROM incidents i LEFT JOIN codes c ON c.catalog = 'incident_type' AND c.code = i.incident_type_id
GROUP BY i.incident_type_id, c.name
