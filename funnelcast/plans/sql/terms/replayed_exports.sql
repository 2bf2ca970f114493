-- uses: tracked_deals, close_rows, activities, deal_attributes, deal_owner_flags, account_contact_profile
-- The open export of each of the `run_days`, from what had happened and been recorded when the day began.
WITH known_slices AS (
    SELECT as_of, opportunity_id, account_id, true_cycle_start, stage_number, slice_start, slice_end,
           stage_number < lag(stage_number) OVER (PARTITION BY as_of, opportunity_id ORDER BY slice_start, stage_number)
               AS fell
    FROM funnel_slices
    SEMI JOIN tracked_deals USING (opportunity_id)
    JOIN opportunities USING (opportunity_id)
    JOIN run_days ON slice_start < as_of
    ANTI JOIN close_rows ON close_rows.opportunity_id = opportunities.opportunity_id AND close_time < as_of
), progress AS (
    SELECT as_of, opportunity_id, max(stage_number) AS max_stage_reached, count(*) FILTER (fell) AS backward_move_count,
           (as_of::DATE - max(true_cycle_start)::DATE)::INT AS days_open,
           (max(slice_start)::DATE - max(true_cycle_start)::DATE)::INT AS cycle_length_days
    FROM known_slices
    GROUP BY as_of, opportunity_id
), activity AS (
    SELECT as_of, opportunity_id,
           count(*) FILTER (kind = 'Task' AND stage_number = 1) AS acct_task_count_stage1,
           count(*) FILTER (kind = 'Task' AND stage_number = 2) AS acct_task_count_stage2,
           count(*) FILTER (kind = 'Task' AND stage_number = 3) AS acct_task_count_stage3,
           count(*) FILTER (kind = 'Task' AND stage_number = 4) AS acct_task_count_stage4,
           count(*) FILTER (kind = 'Task' AND stage_number = 5) AS acct_task_count_stage5,
           count(*) FILTER (kind = 'Cadence' AND stage_number = 1) AS acct_cadence_count_stage1,
           count(*) FILTER (kind = 'Cadence' AND stage_number = 2) AS acct_cadence_count_stage2,
           count(*) FILTER (kind = 'Cadence' AND stage_number = 3) AS acct_cadence_count_stage3,
           count(*) FILTER (kind = 'Cadence' AND stage_number = 4) AS acct_cadence_count_stage4,
           count(*) FILTER (kind = 'Cadence' AND stage_number = 5) AS acct_cadence_count_stage5,
           count(*) FILTER (kind = 'ListEmail' AND stage_number = 1) AS acct_listemail_count_stage1,
           count(*) FILTER (kind = 'ListEmail' AND stage_number = 2) AS acct_listemail_count_stage2,
           count(*) FILTER (kind = 'ListEmail' AND stage_number = 3) AS acct_listemail_count_stage3,
           count(*) FILTER (kind = 'ListEmail' AND stage_number = 4) AS acct_listemail_count_stage4,
           count(*) FILTER (kind = 'ListEmail' AND stage_number = 5) AS acct_listemail_count_stage5,
           count(*) FILTER (kind = 'Email' AND stage_number = 1) AS acct_email_count_stage1,
           count(*) FILTER (kind = 'Email' AND stage_number = 2) AS acct_email_count_stage2,
           count(*) FILTER (kind = 'Email' AND stage_number = 3) AS acct_email_count_stage3,
           count(*) FILTER (kind = 'Email' AND stage_number = 4) AS acct_email_count_stage4,
           count(*) FILTER (kind = 'Email' AND stage_number = 5) AS acct_email_count_stage5,
           count(*) FILTER (kind = 'Call' AND stage_number = 1) AS acct_call_count_stage1,
           count(*) FILTER (kind = 'Call' AND stage_number = 2) AS acct_call_count_stage2,
           count(*) FILTER (kind = 'Call' AND stage_number = 3) AS acct_call_count_stage3,
           count(*) FILTER (kind = 'Call' AND stage_number = 4) AS acct_call_count_stage4,
           count(*) FILTER (kind = 'Call' AND stage_number = 5) AS acct_call_count_stage5,
           count(*) FILTER (kind = 'Meeting' AND stage_number = 1) AS acct_meet_count_stage1,
           count(*) FILTER (kind = 'Meeting' AND stage_number = 2) AS acct_meet_count_stage2,
           count(*) FILTER (kind = 'Meeting' AND stage_number = 3) AS acct_meet_count_stage3,
           count(*) FILTER (kind = 'Meeting' AND stage_number = 4) AS acct_meet_count_stage4,
           count(*) FILTER (kind = 'Meeting' AND stage_number = 5) AS acct_meet_count_stage5
    FROM known_slices LEFT JOIN activities
      ON activities.account_id = known_slices.account_id AND moment BETWEEN slice_start AND slice_end
     AND moment < as_of AND created_date < as_of
    GROUP BY as_of, opportunity_id
)
SELECT *, 'open' AS export_kind
FROM progress
JOIN activity USING (as_of, opportunity_id)
JOIN deal_attributes USING (opportunity_id)
JOIN deal_owner_flags USING (opportunity_id)
LEFT JOIN account_contact_profile USING (account_id)
