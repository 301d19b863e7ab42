-- Services with repeated states, backwards time or skipped states.
WITH p AS (
  SELECT service_id, count(*) FILTER (WHERE from_state = to_state) AS self_transitions,
         count(*) FILTER (WHERE hours < 0) AS negative_gaps
  FROM transitions WHERE pos > 1 GROUP BY service_id
), m AS (
  SELECT t.service_id,
         (SELECT count(*) FROM dim_state s WHERE s.state_order < t.top
            AND s.state_order NOT IN (SELECT state_order FROM fact_named x WHERE x.service_id = t.service_id))
           AS missing_states
  FROM (SELECT service_id, max(state_order) AS top FROM fact_named GROUP BY service_id) t
)
SELECT m.service_id, COALESCE(p.self_transitions, 0) AS self_transitions,
       COALESCE(p.negative_gaps, 0) AS negative_gaps, m.missing_states
FROM m LEFT JOIN p ON p.service_id = m.service_id
WHERE COALESCE(p.self_transitions, 0) > 0 OR COALESCE(p.negative_gaps, 0) > 0 OR m.missing_states > 0
