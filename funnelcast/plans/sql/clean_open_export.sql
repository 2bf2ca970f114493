-- uses: packed_features, open_deals
SELECT opportunity_id, account_id, initiative, current_stage_name, owner_name, true_cycle_start, days_open,
       owner_is_active, owner_is_non_human, is_prospect_desk, is_dead_queue, is_gated, model_name AS model_used,
       days_in_suspect, texts, numbers, counts, derived
FROM open_deals JOIN packed_features USING (export_kind, opportunity_id)
