-- uses: valid_exports as raw_rows, open_deals
SELECT opportunity_id, account_id, vertical, initiative, current_stage_name, owner_name, amount, days_open,
       'Owner is an inactive user - reassign; no prediction until an active owner is assigned' AS alert,
       DATE '2026-11-16' AS alert_date
FROM open_deals
WHERE is_gated
