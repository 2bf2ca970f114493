-- uses: model_rows
SELECT model_name, period, count(*) AS n_rows, count(DISTINCT opportunity_id) AS n_deals,
       weighted_avg(label_won, weight) AS win_rate,
       count(DISTINCT opportunity_id) FILTER (outcome_type = 'Lost') / n_deals AS lost_share,
       count(DISTINCT opportunity_id) FILTER (outcome_type = 'AutoClosed') / n_deals AS auto_closed_share,
       ifnull(sum(weight * (1 - label_won)) / sum(weight) FILTER (label_won = 1), 1) AS tree_won_weight,
       n_rows / nullif(2 * sum(label_won), 0) AS balanced_won_weight,
       n_rows / nullif(2 * sum(1 - label_won), 0) AS balanced_lost_weight
FROM model_rows
GROUP BY model_name, period
