-- uses: scores
SELECT opportunity_id, account_id, vertical, initiative, current_stage_name, max_stage_reached, amount, days_open,
       owner_name, model_name AS model_used, win_probability, raw_score,
       if(win_probability > 0.5, 'Win', 'Lose') AS predicted_outcome, is_prospect_desk, is_dead_queue,
       row_number() OVER (ORDER BY win_probability DESC, opportunity_id) AS rank
FROM scores
