-- Couriers with three or more distinct incidents on one calendar day.
SELECT s.courier_id, CAST(i.reported_at AS DATE) AS alert_date, count(DISTINCT i.incident_id) AS incidents
FROM incidents i JOIN services s ON s.service_id = i.service_id
WHERE s.courier_id IS NOT NULL AND i.reported_at IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT i.incident_id) >= 3
