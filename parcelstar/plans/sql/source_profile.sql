-- Rows, NULLs and exact distinct values of every source column.
SELECT 'departments' AS table_name, 'department_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE department_id IS NULL) AS null_count, count(DISTINCT department_id) AS distinct_count FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count, count(DISTINCT name) AS distinct_count FROM departments
UNION ALL
SELECT 'cities' AS table_name, 'city_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE city_id IS NULL) AS null_count, count(DISTINCT city_id) AS distinct_count FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count, count(DISTINCT name) AS distinct_count FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'department_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE department_id IS NULL) AS null_count, count(DISTINCT department_id) AS distinct_count FROM cities
UNION ALL
SELECT 'codes' AS table_name, 'code_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE code_id IS NULL) AS null_count, count(DISTINCT code_id) AS distinct_count FROM codes
UNION ALL
SELECT 'codes' AS table_name, 'catalog' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE catalog IS NULL) AS null_count, count(DISTINCT catalog) AS distinct_count FROM codes
UNION ALL
SELECT 'codes' AS table_name, 'code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE code IS NULL) AS null_count, count(DISTINCT code) AS distinct_count FROM codes
UNION ALL
SELECT 'codes' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count, count(DISTINCT name) AS distinct_count FROM codes
UNION ALL
SELECT 'companies' AS table_name, 'company_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE company_id IS NULL) AS null_count, count(DISTINCT company_id) AS distinct_count FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count, count(DISTINCT name) AS distinct_count FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'sector' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sector IS NULL) AS null_count, count(DISTINCT sector) AS distinct_count FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'tax_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tax_id IS NULL) AS null_count, count(DISTINCT tax_id) AS distinct_count FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(DISTINCT created_at) AS distinct_count FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, count(DISTINCT updated_at) AS distinct_count FROM companies
UNION ALL
SELECT 'sites' AS table_name, 'site_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE site_id IS NULL) AS null_count, count(DISTINCT site_id) AS distinct_count FROM sites
UNION ALL
SELECT 'sites' AS table_name, 'company_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE company_id IS NULL) AS null_count, count(DISTINCT company_id) AS distinct_count FROM sites
UNION ALL
SELECT 'sites' AS table_name, 'city_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE city_id IS NULL) AS null_count, count(DISTINCT city_id) AS distinct_count FROM sites
UNION ALL
SELECT 'sites' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count, count(DISTINCT name) AS distinct_count FROM sites
UNION ALL
SELECT 'sites' AS table_name, 'address' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE address IS NULL) AS null_count, count(DISTINCT address) AS distinct_count FROM sites
UNION ALL
SELECT 'accounts' AS table_name, 'account_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE account_id IS NULL) AS null_count, count(DISTINCT account_id) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'username' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE username IS NULL) AS null_count, count(DISTINCT username) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'first_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE first_name IS NULL) AS null_count, count(DISTINCT first_name) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'last_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE last_name IS NULL) AS null_count, count(DISTINCT last_name) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE email IS NULL) AS null_count, count(DISTINCT email) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE is_active IS NULL) AS null_count, count(DISTINCT is_active) AS distinct_count FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'date_joined' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE date_joined IS NULL) AS null_count, count(DISTINCT date_joined) AS distinct_count FROM accounts
UNION ALL
SELECT 'app_users' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) AS null_count, count(DISTINCT user_id) AS distinct_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'account_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE account_id IS NULL) AS null_count, count(DISTINCT account_id) AS distinct_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'site_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE site_id IS NULL) AS null_count, count(DISTINCT site_id) AS distinct_count FROM app_users
UNION ALL
SELECT 'couriers' AS table_name, 'courier_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE courier_id IS NULL) AS null_count, count(DISTINCT courier_id) AS distinct_count FROM couriers
UNION ALL
SELECT 'couriers' AS table_name, 'account_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE account_id IS NULL) AS null_count, count(DISTINCT account_id) AS distinct_count FROM couriers
UNION ALL
SELECT 'couriers' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE phone IS NULL) AS null_count, count(DISTINCT phone) AS distinct_count FROM couriers
UNION ALL
SELECT 'couriers' AS table_name, 'hired_on' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE hired_on IS NULL) AS null_count, count(DISTINCT hired_on) AS distinct_count FROM couriers
UNION ALL
SELECT 'destinations' AS table_name, 'destination_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE destination_id IS NULL) AS null_count, count(DISTINCT destination_id) AS distinct_count FROM destinations
UNION ALL
SELECT 'destinations' AS table_name, 'city_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE city_id IS NULL) AS null_count, count(DISTINCT city_id) AS distinct_count FROM destinations
UNION ALL
SELECT 'destinations' AS table_name, 'address' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE address IS NULL) AS null_count, count(DISTINCT address) AS distinct_count FROM destinations
UNION ALL
SELECT 'destinations' AS table_name, 'contact_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE contact_name IS NULL) AS null_count, count(DISTINCT contact_name) AS distinct_count FROM destinations
UNION ALL
SELECT 'services' AS table_name, 'service_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE service_id IS NULL) AS null_count, count(DISTINCT service_id) AS distinct_count FROM services
UNION ALL
SELECT 'services' AS table_name, 'company_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE company_id IS NULL) AS null_count, count(DISTINCT company_id) AS distinct_count FROM services
UNION ALL
SELECT 'services' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) AS null_count, count(DISTINCT user_id) AS distinct_count FROM services
UNION ALL
SELECT 'services' AS table_name, 'courier_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE courier_id IS NULL) AS null_count, count(DISTINCT courier_id) AS distinct_count FROM services
UNION ALL
SELECT 'services' AS table_name, 'destination_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE destination_id IS NULL) AS null_count, count(DISTINCT destination_id) AS distinct_count FROM services
UNION ALL
SELECT 'services' AS table_name, 'service_type_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE service_type_id IS NULL) AS null_count, count(DISTINCT service_type_id) AS distinct_count FROM services
UNION ALL
SELECT 'services' AS table_name, 'vehicle_type_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE vehicle_type_id IS NULL) AS null_count, count(DISTINCT vehicle_type_id) AS distinct_count FROM services
UNION ALL
SELECT 'services' AS table_name, 'requested_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE requested_at IS NULL) AS null_count, count(DISTINCT requested_at) AS distinct_count FROM services
UNION ALL
SELECT 'services' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE description IS NULL) AS null_count, count(DISTINCT description) AS distinct_count FROM services
UNION ALL
SELECT 'state_events' AS table_name, 'event_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE event_id IS NULL) AS null_count, count(DISTINCT event_id) AS distinct_count FROM state_events
UNION ALL
SELECT 'state_events' AS table_name, 'service_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE service_id IS NULL) AS null_count, count(DISTINCT service_id) AS distinct_count FROM state_events
UNION ALL
SELECT 'state_events' AS table_name, 'state_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE state_id IS NULL) AS null_count, count(DISTINCT state_id) AS distinct_count FROM state_events
UNION ALL
SELECT 'state_events' AS table_name, 'event_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE event_date IS NULL) AS null_count, count(DISTINCT event_date) AS distinct_count FROM state_events
UNION ALL
SELECT 'state_events' AS table_name, 'event_time' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE event_time IS NULL) AS null_count, count(DISTINCT event_time) AS distinct_count FROM state_events
UNION ALL
SELECT 'state_events' AS table_name, 'recorded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE recorded_at IS NULL) AS null_count, count(DISTINCT recorded_at) AS distinct_count FROM state_events
UNION ALL
SELECT 'state_events' AS table_name, 'channel' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE channel IS NULL) AS null_count, count(DISTINCT channel) AS distinct_count FROM state_events
UNION ALL
SELECT 'incidents' AS table_name, 'incident_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE incident_id IS NULL) AS null_count, count(DISTINCT incident_id) AS distinct_count FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'service_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE service_id IS NULL) AS null_count, count(DISTINCT service_id) AS distinct_count FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'incident_type_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE incident_type_id IS NULL) AS null_count, count(DISTINCT incident_type_id) AS distinct_count FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'reported_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE reported_at IS NULL) AS null_count, count(DISTINCT reported_at) AS distinct_count FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE description IS NULL) AS null_count, count(DISTINCT description) AS distinct_count FROM incidents
