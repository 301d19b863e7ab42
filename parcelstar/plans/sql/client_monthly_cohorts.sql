-- Clients by first active month, counted in each month they are active.
WITH a AS (
  SELECT DISTINCT f.client_key, d.year, d.month
  FROM fact_state_change f JOIN dim_date d ON f.date_key = d.date_key
  WHERE f.client_key IN (SELECT client_key FROM dim_client)
), c AS (
  SELECT client_key, min(year * 12 + month - 1) AS ym0 FROM a GROUP BY client_key
)
SELECT CAST(c.ym0 // 12 AS INTEGER) AS cohort_year, CAST(c.ym0 % 12 + 1 AS INTEGER) AS cohort_month,
       a.year, a.month, CAST(a.year * 12 + a.month - 1 - c.ym0 AS INTEGER) AS months_since,
       count(*) AS active_clients
FROM a JOIN c ON a.client_key = c.client_key
GROUP BY 1, 2, 3, 4, 5
