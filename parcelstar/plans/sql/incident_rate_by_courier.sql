-- Per courier of the services table: services, services with incidents, incidents and rate.
WITH n AS (SELECT service_id, count(*) AS k FROM incidents GROUP BY service_id)
SELECT s.courier_id, count(*) AS services, count(*) FILTER (WHERE n.k > 0) AS services_with_incident,
       CAST(COALESCE(sum(n.k), 0) AS BIGINT) AS incidents,
       count(*) FILTER (WHERE n.k > 0) / count(*) AS incident_rate
FROM services s LEFT JOIN n ON n.service_id = s.service_id
WHERE s.courier_id IS NOT NULL
GROUP BY s.courier_id
