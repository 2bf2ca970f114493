-- uses: last_seven_days as run_days, replayed_exports as raw_rows, ungated_rows as inputs, scores
SELECT as_of::DATE AS scored_at, opportunity_id, if(is_gated, 'reassign', 'scored') AS status,
       max_stage_reached, days_open, cycle_length_days, backward_move_count::BIGINT AS backward_move_count,
       acct_total_activity, if(is_gated, NULL, model_name) AS model_used, raw_score, win_probability
FROM (FROM scores UNION ALL BY NAME FROM open_deals WHERE is_gated)
