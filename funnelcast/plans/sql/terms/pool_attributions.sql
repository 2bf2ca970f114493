-- uses: pool_rows as inputs, attributions
SELECT attributions.model_name AS part, attributions.*, weight, label_won FROM attributions JOIN inputs USING (row_id)
