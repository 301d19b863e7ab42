-- Mean kept delivery hours per month of the service's start.
SELECT CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month,
       count(*) AS services, avg(hours) AS avg_hours
FROM delivered GROUP BY 1, 2
