-- uses: deal_features, deal_owner_flags
SELECT opportunity_id, account_id, initiative, stage_name AS current_stage_name, owner_name, true_cycle_start,
       (DATE '2026-11-16' - true_cycle_start::DATE)::INT AS days_open,
       owner_is_active, owner_is_non_human, is_prospect_desk, is_dead_queue,
       headcount, pct_contacts_can_contact, amount, max_stage_reached, cycle_length_days, texts, counts
FROM deal_features
JOIN deal_owner_flags USING (opportunity_id)
JOIN (SELECT opportunity_id, stage_name FROM opportunities) USING (opportunity_id)
WHERE trim(stage_name, ' ') NOT IN ('Closed Won / Implemented', 'Closed Lost.')
