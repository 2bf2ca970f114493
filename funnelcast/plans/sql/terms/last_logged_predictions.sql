-- uses: resolved_entries
SELECT {'model_used': model_used, 'model_trained_at': model_trained_at} AS part,
       win_probability AS score, 1::DOUBLE AS weight, label_won
FROM resolved_entries
QUALIFY scored_at = max(scored_at) OVER (PARTITION BY opportunity_id)
