-- uses: funnel_slices
SELECT opportunity_id, true_cycle_start, max(stage_number) AS max_stage_reached,
       first(stage_number ORDER BY slice_start DESC, stage_number DESC) AS current_stage,
       max(slice_start) AS last_stage_start,
       (max(slice_start)::DATE - true_cycle_start::DATE)::INT AS cycle_length_days,
       if(max(stage_number) <= 1, 'suspect', 'prospect_plus') AS model_route
FROM (FROM funnel_slices QUALIFY true_cycle_start = max(true_cycle_start) OVER (PARTITION BY opportunity_id))
GROUP BY opportunity_id, true_cycle_start
