-- uses: open_rows as inputs, scores, score_buckets
WITH members AS (
    SELECT 'bucket' AS section, label, win_probability
    FROM score_buckets LEFT JOIN scores ON win_probability > above AND win_probability <= up_to
    UNION ALL SELECT 'model', model_name, win_probability FROM scores
    UNION ALL SELECT 'stage', current_stage_name, win_probability FROM scores WHERE current_stage_name IS NOT NULL
    UNION ALL
    SELECT 'total', label, win_probability
    FROM unnest(['scored', 'prospect_desk', 'dead_queue']) totals(label)
    LEFT JOIN scores
      ON CASE label WHEN 'prospect_desk' THEN is_prospect_desk WHEN 'dead_queue' THEN is_dead_queue ELSE 1 END = 1
)
SELECT section, label, count(win_probability) AS n,
       100 * n / (SELECT nullif(count(*), 0) FROM scores) AS pct_of_scored,
       avg(win_probability) AS mean_probability, count(*) FILTER (win_probability > 0.5) AS predicted_wins
FROM members
GROUP BY section, label
UNION ALL
SELECT 'total', 'gated', count(*), NULL, NULL, NULL FROM open_deals WHERE is_gated
