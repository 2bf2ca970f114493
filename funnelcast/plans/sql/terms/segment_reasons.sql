-- uses: segment_members
SELECT part, feature, count(*) AS n, n < 30 AS low_confidence, weighted_avg(shap_value, weight) AS mean_signed_shap,
       row_number() OVER (
           PARTITION BY part ORDER BY round(mean_signed_shap, 9) * if(part.direction = 'win', -1, 1), feature
       )::INT AS rank
FROM segment_members
GROUP BY part, feature
