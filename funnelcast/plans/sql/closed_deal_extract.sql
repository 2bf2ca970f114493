-- uses: deal_features, deal_close_outcomes
SELECT opportunity_id, account_id, initiative, true_cycle_start, true_close_date, true_close_fy,
       true_close_quarter_num, is_auto_closed,
       (ifnull(first_left_suspect, true_close_date)::DATE - true_cycle_start::DATE)::INT AS days_in_suspect_total,
       1 AS has_stage_history, label_won,
       headcount, pct_contacts_can_contact, amount, max_stage_reached, cycle_length_days, texts, counts
FROM deal_features JOIN deal_close_outcomes USING (opportunity_id)
WHERE label_won = 1 OR initiative <> 'Dormant Regions'
