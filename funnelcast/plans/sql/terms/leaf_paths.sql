-- uses: tree_nodes
-- Every split above every leaf: the way to the leaf, and the share of the cover that goes that way.
WITH RECURSIVE climb AS (
    SELECT model_name, tree_id, node_id AS leaf_id, leaf_value, node_id, cover, -1 AS step,
           NULL::VARCHAR AS feature, NULL::BOOLEAN AS goes_left, NULL::DOUBLE AS share
    FROM tree_nodes
    WHERE feature IS NULL
    UNION ALL
    SELECT model_name, tree_id, leaf_id, climb.leaf_value, parent.node_id, parent.cover, step + 1,
           parent.feature, parent.left_id = climb.node_id, climb.cover / parent.cover
    FROM climb JOIN tree_nodes parent USING (model_name, tree_id)
    WHERE climb.node_id IN (parent.left_id, parent.right_id)
)
SELECT *, 1::BIGINT << node_id AS node_bit FROM climb WHERE step >= 0
