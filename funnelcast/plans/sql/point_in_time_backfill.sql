-- uses: funnel_slices, tracked_deals, close_rows, activities
WITH states AS (
    SELECT as_of, opportunity_id, account_id, true_cycle_start,
           first(stage_number ORDER BY slice_start DESC, stage_number DESC) AS current_stage,
           max(stage_number) AS max_stage_reached
    FROM funnel_slices
    SEMI JOIN tracked_deals USING (opportunity_id)
    JOIN opportunities USING (opportunity_id)
    JOIN generate_series(TIMESTAMP '2025-12-01', TIMESTAMP '2026-11-01', INTERVAL 1 MONTH) months(as_of)
      ON slice_start < as_of
    GROUP BY ALL
)
SELECT as_of::DATE AS as_of, opportunity_id, current_stage, max_stage_reached,
       (as_of::DATE - true_cycle_start::DATE)::INT AS days_open,
       count(*) FILTER (kind <> 'Meeting') AS tasks_so_far,
       count(*) FILTER (kind = 'Meeting') AS meetings_so_far
FROM states
ANTI JOIN close_rows ON close_rows.opportunity_id = states.opportunity_id AND close_time < as_of
LEFT JOIN activities
  ON activities.account_id = states.account_id
 AND moment >= true_cycle_start AND moment < as_of AND created_date < as_of
GROUP BY ALL
