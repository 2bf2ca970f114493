-- uses: pool_attributions as members, binned
WITH ranks AS (
    SELECT model_name, feature, 100 * weighted_avg(label_won, weight) AS baseline_win_rate_pct,
           row_number() OVER (
               PARTITION BY model_name ORDER BY round(weighted_avg(abs(shap_value), weight), 9) DESC, feature
           )::INT AS feature_rank
    FROM members
    GROUP BY model_name, feature
)
SELECT model_name, feature, bin, feature_rank, count(*) AS n, 100 * weighted_avg(label_won, weight) AS win_rate_pct,
       baseline_win_rate_pct, weighted_avg(shap_value, weight) AS mean_shap, n < 15 AS low_confidence,
       (round(win_rate_pct, 1) > baseline_win_rate_pct) = (round(mean_shap, 4) > 0) AS agrees
FROM binned JOIN ranks USING (model_name, feature)
GROUP BY model_name, feature, bin, feature_rank, baseline_win_rate_pct
