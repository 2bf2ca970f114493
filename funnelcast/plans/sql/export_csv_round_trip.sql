WITH words AS (SELECT ['', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan'] AS no_value)
SELECT opportunity_id, export_kind, account_id,
       if(initiative IN no_value, NULL, initiative) AS initiative,
       if(export_kind = 'closed', true_close_date, NULL) AS true_close_date,
       if(export_kind = 'closed', label_won, NULL) AS label_won,
       if(export_kind = 'closed' OR owner_name IN no_value, NULL, owner_name) AS owner_name,
       if(export_kind = 'closed', NULL, days_open) AS days_open,
       if(vertical IN no_value, NULL, vertical) AS vertical,
       if(billing_state IN no_value, NULL, billing_state) AS billing_state,
       if(active_contact_count IN no_value, NULL, active_contact_count) AS active_contact_count,
       nullif(amount, 'NaN') AS amount
FROM deal_exports, words
