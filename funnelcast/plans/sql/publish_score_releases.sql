-- uses: log_entries
WITH released AS (
    SELECT *, (dense_rank() OVER (ORDER BY scored_at))::INT AS release,
           if(win_probability > 0.5, 'Win', 'Lose') AS predicted_outcome
    FROM log_entries
), streaks AS (
    SELECT *, release - row_number() OVER (PARTITION BY opportunity_id, predicted_outcome ORDER BY release) AS streak
    FROM released
)
SELECT release, opportunity_id, scored_at, release = max(release) OVER () AS is_current,
       model_used, model_trained_at, win_probability, raw_score, predicted_outcome,
       row_number() OVER (PARTITION BY release ORDER BY win_probability DESC, opportunity_id) AS rank,
       min(scored_at) OVER (PARTITION BY opportunity_id, predicted_outcome, streak) AS outcome_since
FROM streaks
QUALIFY release > max(release) OVER () - 3
