-- Fact rows per incident description with their share.
SELECT i.incident_description, count(*) AS occurrences,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM fact_state_change f JOIN dim_incident i ON f.incident_key = i.incident_key
GROUP BY i.incident_description
