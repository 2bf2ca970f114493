-- uses: every_export_row as raw_rows, ungated_rows as inputs, scores
SELECT opportunity_id, current_stage_name, max_stage_reached, model_name AS model_used, win_probability, raw_score,
       model_trained_at, DATE '2026-11-16' AS scored_at
FROM scores
