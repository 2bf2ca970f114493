-- Weighted metrics per `part` of `predictions`, which also has score, weight and label_won.
WITH placed AS (
    SELECT *,
           sum(weight * label_won) OVER from_top / sum(weight) OVER from_top AS precision_here,
           sum(weight * (1 - label_won)) OVER (PARTITION BY part ORDER BY score)
               - sum(weight * (1 - label_won)) OVER (PARTITION BY part, score) / 2 AS lost_beaten
    FROM predictions
    WINDOW from_top AS (PARTITION BY part ORDER BY score DESC)
), ranking AS (
    SELECT part,
           ifnull(weighted_avg(if(score >= 0.5, label_won, NULL), weight), 0) AS precision,
           weighted_avg((score >= 0.5)::INT, weight * label_won) AS recall,
           weighted_avg(lost_beaten, weight * label_won) / sum(weight) FILTER (label_won = 0) AS roc_auc,
           weighted_avg(precision_here, weight * label_won) AS auc_pr
    FROM placed
    GROUP BY part
    HAVING count(DISTINCT label_won) = 2
)
SELECT *
FROM (
    SELECT part, count(*) AS n, weighted_avg(label_won, weight) AS win_rate,
           weighted_avg(score, weight) AS mean_probability, weighted_avg((score - label_won) ** 2, weight) AS brier
    FROM predictions
    GROUP BY part
) LEFT JOIN ranking USING (part)
