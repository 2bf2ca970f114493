-- uses: open_rows as inputs, scores
SELECT scored_at, model_used, model_trained_at, count(*) AS n_rows, count(DISTINCT opportunity_id) AS n_deals,
       avg(win_probability) AS mean_probability, avg(raw_score) AS mean_raw_score
FROM (
    SELECT * FROM prediction_log
    UNION ALL BY NAME
    SELECT opportunity_id, model_name AS model_used, win_probability, raw_score, model_trained_at,
           DATE '2026-11-16' AS scored_at
    FROM scores
)
GROUP BY ALL
