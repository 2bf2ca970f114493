-- uses: open_rows as inputs, scores, attributions
WITH bases AS (
    SELECT model_name, sum(leaf.leaf_value * leaf.cover / root.cover) AS base_value
    FROM tree_nodes leaf JOIN tree_nodes root USING (model_name, tree_id)
    WHERE leaf.feature IS NULL AND root.node_id = 0
    GROUP BY model_name
)
SELECT opportunity_id, feature, model_name, shap_value, base_value, margin
FROM attributions JOIN scores USING (row_id, model_name) JOIN bases USING (model_name)
