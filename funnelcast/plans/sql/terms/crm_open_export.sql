-- uses: open_deal_extract
-- The open extract, unpacked into the columns of an export.
SELECT * EXCLUDE (texts, counts), 'open' AS export_kind,
       texts[1] AS vertical, texts[2] AS sector, texts[3] AS dominant_lead_source, texts[4] AS record_type_name,
       texts[5] AS amount_bucket, texts[6] AS billing_state, counts[1] AS is_remote_geo,
       counts[2] AS prior_account_win_count, counts[3] AS active_contact_count, counts[4] AS backward_move_count,
       counts[5] AS jobcat_executive_count, counts[6] AS jobcat_finance_procurement_count,
       counts[7] AS jobcat_operations_count, counts[8] AS jobcat_it_count,
       counts[9] AS jobcat_people_governance_count, counts[10] AS jobcat_marketing_count,
       counts[11] AS jobcat_vertical_role_count, counts[12] AS jobcat_unknown_count,
       counts[13] AS acct_task_count_stage1, counts[14] AS acct_task_count_stage2,
       counts[15] AS acct_task_count_stage3, counts[16] AS acct_task_count_stage4,
       counts[17] AS acct_task_count_stage5, counts[18] AS acct_cadence_count_stage1,
       counts[19] AS acct_cadence_count_stage2, counts[20] AS acct_cadence_count_stage3,
       counts[21] AS acct_cadence_count_stage4, counts[22] AS acct_cadence_count_stage5,
       counts[23] AS acct_listemail_count_stage1, counts[24] AS acct_listemail_count_stage2,
       counts[25] AS acct_listemail_count_stage3, counts[26] AS acct_listemail_count_stage4,
       counts[27] AS acct_listemail_count_stage5, counts[28] AS acct_email_count_stage1,
       counts[29] AS acct_email_count_stage2, counts[30] AS acct_email_count_stage3,
       counts[31] AS acct_email_count_stage4, counts[32] AS acct_email_count_stage5,
       counts[33] AS acct_call_count_stage1, counts[34] AS acct_call_count_stage2,
       counts[35] AS acct_call_count_stage3, counts[36] AS acct_call_count_stage4,
       counts[37] AS acct_call_count_stage5, counts[38] AS acct_meet_count_stage1,
       counts[39] AS acct_meet_count_stage2, counts[40] AS acct_meet_count_stage3,
       counts[41] AS acct_meet_count_stage4, counts[42] AS acct_meet_count_stage5
FROM open_deal_extract
