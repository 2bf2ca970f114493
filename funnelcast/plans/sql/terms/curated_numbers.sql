-- uses: pool_rows as inputs, input_values, curated_edges
SELECT model_name AS part, * FROM input_values SEMI JOIN curated_edges USING (feature)
UNION ALL BY NAME
SELECT model_name AS part, row_id, 'prior_account_win_count' AS feature, prior_account_win_count AS value FROM inputs
