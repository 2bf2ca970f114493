-- uses: last_logged_predictions as predictions, quality
SELECT part.*, * EXCLUDE (part) FROM quality
