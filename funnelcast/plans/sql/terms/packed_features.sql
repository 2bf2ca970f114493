-- uses: valid_exports as raw_rows, clean_rows
SELECT export_kind, opportunity_id,
       [vertical, sector, dominant_lead_source, record_type_name, amount_bucket, billing_state] AS texts,
       [headcount, pct_contacts_can_contact, amount, max_stage_reached, cycle_length_days] AS numbers,
       [is_remote_geo, prior_account_win_count, active_contact_count, backward_move_count,
        *COLUMNS('^jobcat_|_count_stage')] AS counts,
       [*COLUMNS('^acct_total_activity|_share')] AS derived
FROM clean_rows
