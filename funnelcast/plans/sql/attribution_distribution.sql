-- uses: pool_attributions
SELECT model_name, feature, floor(shap_value / 0.05)::BIGINT AS band, band * 0.05::DOUBLE AS shap_from,
       count(*) AS n, sum(weight) AS weight, avg(value) AS mean_value,
       avg((value IS NULL AND known_category IS NULL)::INT) AS missing_share
FROM pool_attributions
GROUP BY 1, 2, 3
