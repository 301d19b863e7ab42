-- After a load of the whole input the stored fact equals the state-change fact.
SELECT * FROM fact_state_change
