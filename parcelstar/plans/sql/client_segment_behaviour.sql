-- Clients, services, urgency, incidents, delivery hours and peak times per industry.
WITH clients AS (
    SELECT client_key, coalesce(nullif(lower(trim(industry, ' ')), ''), 'No asignado') AS segment FROM dim_client),
facts AS (
    SELECT c.segment, f.*, u.urgency_category, s.state_name, d.day_of_week, t.hour
    FROM fact_state_change f JOIN clients c ON c.client_key = f.client_key
    LEFT JOIN dim_urgency u ON u.urgency_key = f.urgency_key LEFT JOIN dim_state s ON s.state_key = f.state_key
    LEFT JOIN dim_date d ON d.date_key = f.date_key LEFT JOIN dim_time t ON t.time_key = f.time_key),
counted AS (
    SELECT segment, count(DISTINCT client_key) AS active, count(DISTINCT service_id) AS services,
           count(DISTINCT service_id) FILTER (WHERE urgency_category = 'Alta') AS urgent,
           count(DISTINCT service_id) FILTER (WHERE incident_key <> 1) AS incidents
    FROM facts GROUP BY segment),
times AS (
    SELECT p.segment, avg(d.hours) AS hours
    FROM (SELECT DISTINCT segment, service_id FROM facts) p JOIN delivered d ON d.service_id = p.service_id GROUP BY p.segment),
weekdays AS (
    SELECT DISTINCT ON (segment) segment, day_of_week FROM (
        SELECT segment, day_of_week, count(DISTINCT service_id) AS n FROM facts
        WHERE state_name = 'Iniciado' AND day_of_week IS NOT NULL GROUP BY ALL)
    ORDER BY segment, n DESC, day_of_week),
hours AS (
    SELECT DISTINCT ON (segment) segment, hour FROM (
        SELECT segment, hour, count(DISTINCT service_id) AS n FROM facts
        WHERE state_name = 'Iniciado' AND hour IS NOT NULL GROUP BY ALL)
    ORDER BY segment, n DESC, hour)
SELECT a.segment, a.clients, coalesce(c.active, 0) AS active_clients, coalesce(c.services, 0) AS services,
       coalesce(c.urgent, 0) AS urgent_services, coalesce(c.incidents, 0) AS incident_services,
       c.services / c.active AS services_per_client, t.hours AS avg_delivery_hours,
       w.day_of_week AS peak_weekday, h.hour AS peak_hour
FROM (SELECT segment, count(*) AS clients FROM clients GROUP BY segment) a
LEFT JOIN counted c USING (segment) LEFT JOIN times t USING (segment)
LEFT JOIN weekdays w USING (segment) LEFT JOIN hours h USING (segment)
