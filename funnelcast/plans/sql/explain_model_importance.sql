-- uses: pool_attributions
SELECT model_name, feature, weighted_avg(abs(shap_value), weight) AS mean_abs_shap,
       ifnull(100 * mean_abs_shap / nullif(sum(mean_abs_shap) OVER (PARTITION BY model_name), 0), 0) AS pct_of_total,
       weighted_avg(shap_value, weight) AS mean_signed_shap,
       if(mean_signed_shap > 0, 'toward WON', 'toward LOST') AS direction,
       row_number() OVER (PARTITION BY model_name ORDER BY round(mean_abs_shap, 9) DESC, feature)::INT AS rank
FROM pool_attributions
GROUP BY model_name, feature
