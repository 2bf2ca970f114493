-- uses: routed_predictions as predictions, quality
SELECT n, n_suspect, n_prospect_plus, win_rate, precision, recall, roc_auc, auc_pr,
       mean_won, mean_lost, mean_auto_closed
FROM quality, (
    SELECT count(*) FILTER (model_name = 'suspect') AS n_suspect,
           count(*) FILTER (model_name = 'prospect_plus') AS n_prospect_plus,
           avg(score) FILTER (outcome_type = 'Won') AS mean_won,
           avg(score) FILTER (outcome_type = 'Lost') AS mean_lost,
           avg(score) FILTER (outcome_type = 'AutoClosed') AS mean_auto_closed
    FROM predictions
)
WHERE n_prospect_plus > 0
