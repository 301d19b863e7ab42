-- Fact rows per (year, month) partition of the date key; undated rows in the NULL partition.
SELECT d.year, d.month, count(*) AS row_count
FROM fact_state_change f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month
