-- uses: model_rows as inputs, scores
SELECT * FROM scores
