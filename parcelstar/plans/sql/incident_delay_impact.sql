-- Delivery hours of services with each type of incident, against services of the same urgency without any.
WITH kept AS (
    SELECT d.service_id, d.hours, coalesce(any_value(u.urgency_category), 'none') AS category
    FROM delivered d JOIN fact_state_change f ON f.service_id = d.service_id
    LEFT JOIN dim_urgency u ON u.urgency_key = f.urgency_key
    GROUP BY d.service_id, d.hours),
usual AS (
    SELECT category, avg(hours) AS hours FROM kept
    WHERE service_id NOT IN (SELECT service_id FROM incidents) GROUP BY category),
had AS (SELECT DISTINCT service_id, incident_type_id FROM incidents WHERE incident_type_id IS NOT NULL)
SELECT h.incident_type_id, i.incident_description, count(*) AS services, avg(k.hours) AS avg_hours,
       avg(k.hours - u.hours) AS extra_hours
FROM had h JOIN kept k ON k.service_id = h.service_id LEFT JOIN usual u ON u.category = k.category
LEFT JOIN dim_incident i ON i.incident_type_id = h.incident_type_id
GROUP BY h.incident_type_id, i.incident_description
