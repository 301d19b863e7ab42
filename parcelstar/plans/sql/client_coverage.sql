-- Clients with and without services.
SELECT count(*) AS clients,
       count(*) FILTER (WHERE client_key IN (SELECT client_key FROM fact_state_change)) AS with_services,
       count(*) - count(*) FILTER (WHERE client_key IN (SELECT client_key FROM fact_state_change))
         AS without_services
FROM dim_client
