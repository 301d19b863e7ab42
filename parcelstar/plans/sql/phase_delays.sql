-- Mean hours per phase between consecutive different states.
SELECT from_state || ' -> ' || to_state AS phase, avg(hours) AS avg_hours
FROM transitions
WHERE pos > 1 AND from_state <> to_state AND hours >= 0 AND hours < 500
GROUP BY 1
