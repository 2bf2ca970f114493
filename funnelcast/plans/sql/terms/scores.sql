-- uses: row_turns, leaf_paths
-- The `inputs` with their scores. A row reaches the leaf whose path agrees with its turns.
WITH leaves AS (
    SELECT model_name, tree_id, leaf_value,
           bit_or(node_bit) AS path_splits, bit_or(node_bit * goes_left::INT) AS path_lefts
    FROM leaf_paths
    GROUP BY model_name, tree_id, leaf_id, leaf_value
), reached AS (
    SELECT row_id, leaf_value
    FROM row_turns JOIN leaves USING (model_name, tree_id)
    WHERE lefts & path_splits = path_lefts
    UNION ALL
    SELECT row_id, leaf_value FROM inputs JOIN tree_nodes USING (model_name) WHERE node_id = 0 AND feature IS NULL
), margins AS (
    SELECT row_id, fsum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS raw_score,
           least(greatest(raw_score, 1e-6), 1 - 1e-6) AS clipped
    FROM reached
    GROUP BY row_id
)
SELECT inputs.*, margin, raw_score, trained_at AS model_trained_at,
       1 / (1 + exp(-(calibration_slope * ln(clipped / (1 - clipped)) + calibration_intercept))) AS win_probability
FROM inputs JOIN margins USING (row_id) JOIN saved_models USING (model_name)
