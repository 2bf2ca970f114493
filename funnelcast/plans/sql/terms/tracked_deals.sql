-- uses: funnel_slices
-- Deals with a funnel slice whose rows all agree on a cycle start.
SELECT opportunity_id, any_value(true_cycle_start) AS true_cycle_start
FROM stage_history SEMI JOIN funnel_slices USING (opportunity_id)
GROUP BY opportunity_id
HAVING count(DISTINCT true_cycle_start) = 1 AND bool_and(true_cycle_start IS NOT NULL)
