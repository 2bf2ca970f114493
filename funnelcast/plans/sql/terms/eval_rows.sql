-- uses: model_rows
SELECT * FROM model_rows WHERE period = 'eval'
