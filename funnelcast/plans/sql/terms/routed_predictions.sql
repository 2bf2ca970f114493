-- uses: eval_rows as inputs, scores
SELECT 'system' AS part, win_probability AS score, 1::DOUBLE AS weight, label_won, model_name, outcome_type
FROM scores
WHERE if(model_name = 'suspect', max_stage_reached <= 1 AND days_in_suspect = 0, true)
