-- uses: input_values, tree_nodes
-- Per row of `inputs` and tree, a bit for each node at which the row would go left.
SELECT row_id, model_name, tree_id,
       bit_or(coalesce(value < threshold, list_contains(left_categories, known_category), missing_left)::BIGINT
              << node_id) AS lefts
FROM input_values JOIN tree_nodes USING (model_name, feature)
GROUP BY ALL
