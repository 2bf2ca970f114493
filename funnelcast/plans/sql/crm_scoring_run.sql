-- uses: crm_open_export as raw_rows, ungated_rows as inputs, ranked_scores
SELECT * FROM ranked_scores
