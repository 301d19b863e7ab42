-- The star schema over the source tables, written for DuckDB as a list of named subqueries.
-- It states independently what the Spark builders compute; the report queries are written
-- against these names.
month_names AS (
  SELECT ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
          'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'] AS m,
         ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'] AS d
),
dim_date AS (
  SELECT CAST(i + 1 AS BIGINT) AS date_key, dd AS full_date,
         CAST(year(dd) AS INTEGER) AS year, CAST(quarter(dd) AS INTEGER) AS quarter,
         CAST(month(dd) AS INTEGER) AS month, (SELECT m FROM month_names)[month(dd)] AS month_name,
         CAST(day(dd) AS INTEGER) AS day_of_month, CAST(isodow(dd) AS INTEGER) AS day_of_week,
         (SELECT d FROM month_names)[isodow(dd)] AS day_name, isodow(dd) >= 6 AS is_weekend
  FROM (SELECT i, CAST(DATE '2023-01-01' + CAST(i AS INTEGER) AS DATE) AS dd
        FROM range(0, 1096) t(i))
),
dim_time AS (
  SELECT CAST(i + 1 AS BIGINT) AS time_key, printf('%02d:%02d:00', i // 60, i % 60) AS full_time,
         CAST(i // 60 AS INTEGER) AS hour, CAST(i % 60 AS INTEGER) AS minute,
         CASE WHEN i // 60 <= 5 THEN 'Madrugada' WHEN i // 60 <= 11 THEN 'Mañana'
              WHEN i // 60 <= 17 THEN 'Tarde' ELSE 'Noche' END AS day_part
  FROM range(0, 1440) t(i)
),
dim_client AS (
  SELECT CAST(row_number() OVER (ORDER BY company_id) AS BIGINT) AS client_key,
         company_id AS client_id, name AS client_name, sector AS industry
  FROM companies
),
dim_geography AS (
  SELECT CAST(row_number() OVER (ORDER BY c.city_id) AS BIGINT) AS geography_key,
         c.city_id, c.name AS city, d.name AS department, 'Colombia' AS country
  FROM cities c JOIN departments d ON c.department_id = d.department_id
),
dim_site AS (
  SELECT CAST(row_number() OVER (ORDER BY s.site_id) AS BIGINT) AS site_key, s.site_id,
         s.name AS site_name, c.client_key, s.address, COALESCE(g.geography_key, -1) AS geography_key
  FROM sites s
  LEFT JOIN dim_client c ON s.company_id = c.client_id
  LEFT JOIN dim_geography g ON s.city_id = g.city_id
),
usual_vehicle AS (
  SELECT courier_id, vehicle_type_id, n AS services FROM (
    SELECT courier_id, vehicle_type_id, count(*) AS n,
           row_number() OVER (PARTITION BY courier_id ORDER BY count(*) DESC, vehicle_type_id) AS rn
    FROM services WHERE courier_id IS NOT NULL AND vehicle_type_id IS NOT NULL
    GROUP BY courier_id, vehicle_type_id) WHERE rn = 1
),
courier_vehicle AS (
  SELECT u.courier_id, u.vehicle_type_id, CAST(u.services AS BIGINT) AS services, v.name AS vehicle_name
  FROM usual_vehicle u LEFT JOIN codes v ON v.catalog = 'vehicle_type' AND v.code = u.vehicle_type_id
),
dim_courier AS (
  SELECT CAST(row_number() OVER (ORDER BY c.courier_id) AS BIGINT) AS courier_key, c.courier_id,
         a.first_name || ' ' || a.last_name AS courier_name,
         COALESCE(v.vehicle_name, 'No asignado') AS vehicle_type
  FROM couriers c JOIN accounts a ON c.account_id = a.account_id
  LEFT JOIN courier_vehicle v ON v.courier_id = c.courier_id
),
dim_urgency AS (
  SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS urgency_key, code AS service_type_id,
         name AS urgency_description,
         CASE WHEN contains(lower(name), 'urgente') OR contains(lower(name), 'urgencia')
                   OR contains(lower(name), 'vital') THEN 'Alta'
              WHEN contains(lower(name), 'normal') OR contains(lower(name), '2-3')
                   OR contains(lower(name), 'comercial') OR contains(lower(name), 'clínico')
                   OR contains(lower(name), 'clinico') THEN 'Media'
              ELSE 'Baja' END AS urgency_category
  FROM codes WHERE catalog = 'service_type'
),
dim_state AS (
  SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS state_key, code AS state_order,
         name AS state_name
  FROM codes WHERE catalog = 'state'
),
dim_incident AS (
  SELECT CAST(1 AS BIGINT) AS incident_key, CAST(-1 AS BIGINT) AS incident_type_id,
         'Sin Novedad' AS incident_description, 'Ninguna' AS incident_category
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY code) + 1 AS BIGINT), code, name, 'General'
  FROM codes WHERE catalog = 'incident_type'
),
events_unique AS (
  SELECT * FROM state_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
latest_incident AS (
  SELECT service_id, incident_id, incident_type_id, reported_at,
         count(*) OVER (PARTITION BY service_id) AS incident_count
  FROM incidents
  QUALIFY row_number() OVER (PARTITION BY service_id
                             ORDER BY reported_at DESC NULLS FIRST,
                                      incident_type_id DESC NULLS LAST, incident_id DESC) = 1
),
state_change_context AS (
  SELECT e.event_id, e.service_id, e.state_id, e.event_date, e.event_time, s.company_id,
         s.courier_id, s.service_type_id, u.site_id AS origin_site_id,
         d.city_id AS destination_city_id, d.address AS destination_address,
         li.incident_type_id
  FROM events_unique e
  JOIN services s ON e.service_id = s.service_id
  LEFT JOIN app_users u ON s.user_id = u.user_id
  LEFT JOIN destinations d ON s.destination_id = d.destination_id
  LEFT JOIN latest_incident li ON li.service_id = s.service_id
),
ctx_times AS (
  SELECT *, COALESCE(regexp_full_match(event_time,
              '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'), false) AS time_ok
  FROM state_change_context
),
fact_rows AS (
  SELECT x.event_id,
         CASE WHEN x.event_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
              THEN CAST(date_diff('day', DATE '2023-01-01', x.event_date) + 1 AS BIGINT) END AS date_key,
         CASE WHEN x.time_ok THEN CAST(CAST(substr(x.event_time, 1, 2) AS INTEGER) * 60
              + CAST(substr(x.event_time, 4, 2) AS INTEGER) + 1 AS BIGINT) END AS time_key,
         CASE WHEN x.time_ok AND regexp_full_match(x.event_time, '..:..:00(\.0{1,6})?')
              THEN CAST(CAST(substr(x.event_time, 1, 2) AS INTEGER) * 60
              + CAST(substr(x.event_time, 4, 2) AS INTEGER) + 1 AS BIGINT) END AS exact_time_key,
         c.client_key, st.site_key AS origin_site_key, g.geography_key AS destination_geography_key,
         COALESCE(co.courier_key, -1) AS courier_key, ds.state_key,
         COALESCE(ur.urgency_key, -1) AS urgency_key, COALESCE(di.incident_key, 1) AS incident_key,
         x.service_id, x.destination_address,
         CASE WHEN x.time_ok AND x.event_date IS NOT NULL
              THEN CAST(CAST(x.event_date AS VARCHAR) || ' ' || x.event_time AS TIMESTAMP) END AS state_ts,
         CAST(1 AS INTEGER) AS state_count
  FROM ctx_times x
  LEFT JOIN dim_client c ON x.company_id = c.client_id
  LEFT JOIN dim_site st ON x.origin_site_id = st.site_id
  LEFT JOIN dim_geography g ON x.destination_city_id = g.city_id
  LEFT JOIN dim_courier co ON x.courier_id = co.courier_id
  LEFT JOIN dim_state ds ON x.state_id = ds.state_order
  LEFT JOIN dim_urgency ur ON x.service_type_id = ur.service_type_id
  LEFT JOIN dim_incident di ON x.incident_type_id = di.incident_type_id
),
fact_all AS (
  SELECT CAST(row_number() OVER (ORDER BY event_id) AS BIGINT) AS state_change_key, *
  FROM fact_rows
),
fact_state_change AS (
  SELECT state_change_key, date_key, time_key, client_key, origin_site_key,
         destination_geography_key, courier_key, state_key, urgency_key, incident_key, service_id,
         destination_address, state_ts, state_count
  FROM fact_all
),
fact_state_change_exact_time AS (
  SELECT state_change_key, date_key, exact_time_key AS time_key, client_key, origin_site_key,
         destination_geography_key, courier_key, state_key, urgency_key, incident_key, service_id,
         destination_address, state_ts, state_count
  FROM fact_all
),
fact_named AS (
  SELECT f.*, s.state_order, s.state_name FROM fact_state_change f
  JOIN dim_state s ON f.state_key = s.state_key
),
transitions AS (
  SELECT state_change_key, service_id, urgency_key,
         lag(state_name) OVER w AS from_state, state_name AS to_state,
         date_diff('microsecond', lag(state_ts) OVER w, state_ts) / 3600000000.0 AS hours,
         row_number() OVER w AS pos
  FROM fact_named
  WINDOW w AS (PARTITION BY service_id ORDER BY state_order, state_ts NULLS FIRST, state_change_key)
),
lifecycle AS (
  SELECT service_id, min(state_ts) AS start_ts,
         max(CASE WHEN state_name = 'Terminado completo' THEN state_ts END) AS end_ts
  FROM fact_named GROUP BY service_id
),
delivered AS (
  SELECT service_id, start_ts, end_ts, date_diff('microsecond', start_ts, end_ts) AS micros,
         date_diff('microsecond', start_ts, end_ts) / 3600000000.0 AS hours
  FROM lifecycle
  WHERE end_ts IS NOT NULL
    AND date_diff('microsecond', start_ts, end_ts) >= 0
    AND date_diff('microsecond', start_ts, end_ts) < 1000 * CAST(3600000000 AS BIGINT)
)
