-- uses: both_score_kinds as predictions, quality
SELECT part.*, * EXCLUDE (part, mean_probability, brier) FROM quality
