-- uses: open_rows as inputs, ranked_scores
SELECT * FROM ranked_scores
