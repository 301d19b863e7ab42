-- Mean hours from first change to last completion, outliers removed.
SELECT avg(hours) AS avg_hours FROM delivered
