-- Nearest-rank median, 90th and 99th percentile of kept delivery hours.
WITH r AS (SELECT micros, row_number() OVER (ORDER BY micros) AS rn, count(*) OVER () AS n FROM delivered)
SELECT (SELECT count(*) FROM delivered) AS services,
       (SELECT min(micros) FROM r WHERE rn >= ceil(0.5 * n)) / 3600000000.0 AS p50_hours,
       (SELECT min(micros) FROM r WHERE rn >= ceil(CAST(0.9 AS DECIMAL(12,6)) * n)) / 3600000000.0 AS p90_hours,
       (SELECT min(micros) FROM r WHERE rn >= ceil(CAST(0.99 AS DECIMAL(12,6)) * n)) / 3600000000.0 AS p99_hours
