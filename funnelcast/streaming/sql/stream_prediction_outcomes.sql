-- uses: close_rows
SELECT DISTINCT opportunity_id, scored_at, model_used, model_trained_at, win_probability, close_time, label_won,
       (close_time::DATE - scored_at)::INT AS lead_days,
       if(label_won = 1, win_probability > 0.5, win_probability <= 0.5) AS is_correct
FROM prediction_log JOIN close_rows USING (opportunity_id)
WHERE close_time::DATE > scored_at
