-- Paths of services up to their first completion.
WITH changes AS (
    SELECT f.service_id, f.state_ts, s.state_name,
           row_number() OVER o AS n,
           count(*) FILTER (WHERE s.state_name = 'Terminado completo') OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS done
    FROM fact_state_change f JOIN dim_state s ON f.state_key = s.state_key
    WHERE f.state_ts IS NOT NULL
    WINDOW o AS (PARTITION BY f.service_id ORDER BY f.state_ts, s.state_order, f.state_change_key)),
taken AS (
    SELECT service_id, string_agg(state_name, ' -> ' ORDER BY n) AS path,
           (epoch_us(max(state_ts)) - epoch_us(min(state_ts))) / 3.6e9 AS hours
    FROM changes WHERE done = 0 GROUP BY service_id)
SELECT path, count(*) AS services, 100.0 * count(*) / (SELECT count(*) FROM taken) AS pct, avg(hours) AS avg_hours
FROM taken GROUP BY path
