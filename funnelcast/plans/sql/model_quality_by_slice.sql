-- uses: sliced_predictions as predictions, quality
SELECT part.*, * EXCLUDE (part, brier) FROM quality
