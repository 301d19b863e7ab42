-- Every distinct event of a known service with its fact keys, keyed by event id.
SELECT event_id, date_key, time_key, client_key, origin_site_key, destination_geography_key,
       courier_key, state_key, urgency_key, service_id, state_ts
FROM fact_all
