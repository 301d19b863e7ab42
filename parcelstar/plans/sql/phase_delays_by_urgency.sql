-- Mean hours per phase and urgency category.
SELECT u.urgency_category, t.from_state || ' -> ' || t.to_state AS phase, count(*) AS pairs,
       avg(t.hours) AS avg_hours
FROM transitions t LEFT JOIN dim_urgency u ON t.urgency_key = u.urgency_key
WHERE t.pos > 1 AND t.from_state <> t.to_state AND t.hours >= 0 AND t.hours < 500
GROUP BY 1, 2
