-- uses: pool_rows as inputs, input_values, curated_edges
SELECT model_name AS part, * FROM input_values ANTI JOIN curated_edges USING (feature) WHERE NOT is_category
