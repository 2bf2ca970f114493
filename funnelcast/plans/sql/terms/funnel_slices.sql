-- Visits to the stages before the close, in the current sales cycle.
SELECT * FROM stage_history WHERE stage_number <= 5 AND slice_start >= true_cycle_start
