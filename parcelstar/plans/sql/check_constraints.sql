-- Violations of the declared keys and references, one row per rule.
SELECT 'event_repeated_row' AS rule, (SELECT count(*) - count(DISTINCT event_id) FROM state_events) AS violations
UNION ALL SELECT 'event_unknown_service', (SELECT count(*) FROM events_unique WHERE service_id NOT IN (SELECT service_id FROM services))
UNION ALL SELECT 'fact_null_date_key', (SELECT count(*) FROM fact_state_change WHERE date_key IS NULL)
UNION ALL SELECT 'fact_null_time_key', (SELECT count(*) FROM fact_state_change WHERE time_key IS NULL)
UNION ALL SELECT 'fact_null_client_key', (SELECT count(*) FROM fact_state_change WHERE client_key IS NULL)
UNION ALL SELECT 'fact_null_origin_site_key', (SELECT count(*) FROM fact_state_change WHERE origin_site_key IS NULL)
UNION ALL SELECT 'fact_null_destination_geography_key', (SELECT count(*) FROM fact_state_change WHERE destination_geography_key IS NULL)
UNION ALL SELECT 'fact_null_state_key', (SELECT count(*) FROM fact_state_change WHERE state_key IS NULL)
UNION ALL SELECT 'fact_null_state_ts', (SELECT count(*) FROM fact_state_change WHERE state_ts IS NULL)
UNION ALL SELECT 'fact_unassigned_courier', (SELECT count(*) FROM fact_state_change WHERE courier_key = -1)
UNION ALL SELECT 'fact_unknown_urgency', (SELECT count(*) FROM fact_state_change WHERE urgency_key = -1)
UNION ALL SELECT 'site_unknown_geography', (SELECT count(*) FROM dim_site WHERE geography_key = -1)
UNION ALL SELECT 'courier_without_account', (SELECT count(*) FROM couriers WHERE courier_id NOT IN (SELECT courier_id FROM dim_courier))
UNION ALL SELECT 'city_without_department', (SELECT count(*) FROM cities WHERE city_id NOT IN (SELECT city_id FROM dim_geography))
UNION ALL SELECT 'dimension_duplicate_natural_key',
  (SELECT (SELECT count(*) - count(DISTINCT full_date) FROM dim_date) + (SELECT count(*) - count(DISTINCT full_time) FROM dim_time)
        + (SELECT count(*) - count(DISTINCT client_id) FROM dim_client) + (SELECT count(*) - count(DISTINCT city_id) FROM dim_geography)
        + (SELECT count(*) - count(DISTINCT site_id) FROM dim_site) + (SELECT count(*) - count(DISTINCT courier_id) FROM dim_courier)
        + (SELECT count(*) - count(DISTINCT service_type_id) FROM dim_urgency) + (SELECT count(*) - count(DISTINCT state_order) FROM dim_state)
        + (SELECT count(*) - count(DISTINCT incident_type_id) FROM dim_incident))
