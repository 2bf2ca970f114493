-- Current history rows in the won or the lost stage.
SELECT opportunity_id, true_cycle_start, slice_start AS close_time,
       (trim(stage_name, ' ') = 'Closed Won / Implemented')::INT AS label_won
FROM stage_history
WHERE is_current AND trim(stage_name, ' ') IN ('Closed Won / Implemented', 'Closed Lost.')
