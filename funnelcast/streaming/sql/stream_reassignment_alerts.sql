-- uses: deal_owner_flags
SELECT opportunity_id, account_id, owner_id, opportunities.owner_name, stage_name, nullif(amount, 'NaN') AS amount,
       DATE '2026-11-16' AS alert_date
FROM opportunities JOIN deal_owner_flags USING (opportunity_id)
WHERE is_inactive_human AND trim(stage_name, ' ') NOT IN ('Closed Won / Implemented', 'Closed Lost.')
