-- uses: closed_deals, packed_features
SELECT opportunity_id, account_id, initiative, true_cycle_start, true_close_date, true_close_fy, true_close_quarter_num,
       is_auto_closed, days_in_suspect_total, has_stage_history, label_won, outcome_type, fy_quarter,
       texts, numbers, counts, derived
FROM closed_deals JOIN packed_features USING (export_kind, opportunity_id)
