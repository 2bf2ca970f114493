-- uses: both_score_kinds
SELECT part.model_name, part.score_kind, list_min([k FOR k IN range(1, 11) IF score <= k / 10])::INT AS bin,
       count(*) AS n, weighted_avg(score, weight) AS mean_predicted, weighted_avg(label_won, weight) AS actual_win_rate
FROM both_score_kinds
WHERE part.period = 'eval'
GROUP BY 1, 2, 3
