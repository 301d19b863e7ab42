-- Distinct services for each pair of a period level and a region level.
SELECT p.level AS period_level, d.year, CASE WHEN p.level <> 'year' THEN d.quarter END AS quarter,
       CASE WHEN p.level = 'month' THEN d.month END AS month, r.level AS region_level, g.country,
       CASE WHEN r.level <> 'country' THEN g.department END AS department,
       CASE WHEN r.level = 'city' THEN g.city_id END AS city_id, CASE WHEN r.level = 'city' THEN g.city END AS city,
       count(DISTINCT f.service_id) AS total_services
FROM fact_state_change f JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_geography g ON g.geography_key = f.destination_geography_key
CROSS JOIN (VALUES ('month'), ('quarter'), ('year')) p(level)
CROSS JOIN (VALUES ('city'), ('department'), ('country')) r(level)
GROUP BY ALL
