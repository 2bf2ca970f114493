-- uses: deal_attributes, deal_stage_progress, prior_account_wins, stage_activity_counts, account_contact_profile
-- The features that both extracts share, for every tracked deal.
WITH grid AS (
    SELECT opportunity_id,
           list(ifnull(task_count, 0) ORDER BY stage_number) || list(ifnull(cadence_count, 0) ORDER BY stage_number)
        || list(ifnull(listemail_count, 0) ORDER BY stage_number) || list(ifnull(email_count, 0) ORDER BY stage_number)
        || list(ifnull(call_count, 0) ORDER BY stage_number) || list(ifnull(meet_count, 0) ORDER BY stage_number)
           AS activity
    FROM (SELECT opportunity_id, unnest([1, 2, 3, 4, 5]) AS stage_number FROM deal_stage_progress)
    LEFT JOIN stage_activity_counts USING (opportunity_id, stage_number)
    GROUP BY opportunity_id
)
SELECT opportunity_id, account_id, initiative, true_cycle_start, first_left_suspect,
       headcount, pct_contacts_can_contact, amount, max_stage_reached, cycle_length_days,
       [vertical, sector, dominant_lead_source, record_type_name, amount_bucket, billing_state] AS texts,
       [is_remote_geo, prior_account_win_count, active_contact_count, backward_move_count,
        jobcat_executive_count, jobcat_finance_procurement_count, jobcat_operations_count, jobcat_it_count,
        jobcat_people_governance_count, jobcat_marketing_count, jobcat_vertical_role_count, jobcat_unknown_count]
       || activity AS counts
FROM deal_attributes
JOIN deal_stage_progress USING (opportunity_id)
JOIN (SELECT opportunity_id, prior_account_win_count FROM prior_account_wins) USING (opportunity_id)
JOIN grid USING (opportunity_id)
LEFT JOIN account_contact_profile USING (account_id)
