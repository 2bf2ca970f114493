SELECT opportunity_id, scored_at, model_used, model_trained_at, win_probability, raw_score,
       min(scored_at) OVER (PARTITION BY opportunity_id) AS first_scored_at,
       count(*) OVER (PARTITION BY opportunity_id) AS log_rows
FROM prediction_log
QUALIFY row_number() OVER (
    PARTITION BY opportunity_id
    ORDER BY scored_at DESC, model_trained_at DESC, win_probability DESC, raw_score DESC, model_used DESC
) = 1
