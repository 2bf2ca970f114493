-- uses: log_entries
SELECT owner_id, count(*) AS n, sum(win_probability) AS expected_wins,
       sum(win_probability * ifnull(nullif(amount, 'NaN'), 0)) AS expected_amount,
       count(*) FILTER (amount IS NULL OR isnan(amount) OR amount = 0) AS deals_without_amount,
       first(opportunity_id ORDER BY win_probability DESC, opportunity_id) AS best_opportunity_id
FROM log_entries JOIN opportunities USING (opportunity_id)
WHERE scored_at = (SELECT max(scored_at) FROM prediction_log)
GROUP BY owner_id
