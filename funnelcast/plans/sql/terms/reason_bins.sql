-- uses: main_reason_members as members, binned
SELECT part, feature, bin, count(*) AS n, weighted_avg(shap_value, weight) AS mean_shap, n < 15 AS low_confidence,
       row_number() OVER (
           PARTITION BY part, feature ORDER BY round(mean_shap, 9) * if(part.direction = 'win', -1, 1), bin
       )::INT AS bin_rank
FROM binned
GROUP BY part, feature, bin
