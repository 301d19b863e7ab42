-- Consecutive pairs of each service's state changes, unfiltered.
SELECT state_change_key, service_id, from_state, to_state, hours
FROM transitions WHERE pos > 1
