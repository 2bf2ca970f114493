-- uses: open_rows as inputs, scores
SELECT *, row_number() OVER (PARTITION BY vertical ORDER BY round(avg_win_prob, 9), initiative)::INT AS risk_rank
FROM (
    SELECT vertical, ifnull(initiative, '(no initiative)') AS initiative, count(*) AS n,
           avg(win_probability) AS avg_win_prob, count(*) FILTER (win_probability <= 0.5) / n AS pct_predicted_lost,
           count(*) FILTER (model_name = 'suspect') / n AS pct_suspect_model, n < 15 AS low_confidence
    FROM scores
    GROUP BY 1, 2
)
