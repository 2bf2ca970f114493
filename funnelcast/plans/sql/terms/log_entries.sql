-- The row that stands for each deal and scoring day.
SELECT * FROM prediction_log
QUALIFY row_number() OVER (
    PARTITION BY opportunity_id, scored_at
    ORDER BY model_trained_at DESC, win_probability DESC, raw_score DESC, model_used DESC
) = 1
