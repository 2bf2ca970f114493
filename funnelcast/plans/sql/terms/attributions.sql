-- uses: row_turns, leaf_paths
-- The `input_values` with their Shapley values. These are summed over all coalitions of each leaf's features,
-- once for every way in which a row can turn at the splits above that leaf.
WITH turnings AS (
    SELECT *, unnest(range(1 << depth)) AS turning
    FROM (SELECT *, count(*) OVER (PARTITION BY model_name, tree_id, leaf_id) AS depth FROM leaf_paths)
), players AS (
    SELECT model_name, tree_id, leaf_id, turning, feature, leaf_value,
           bool_and(((turning >> step) & 1 = 1) = goes_left)::INT AS passes, product(share) AS share,
           bit_or(node_bit) AS splits, bit_or(node_bit * ((turning >> step) & 1)) AS lefts,
           1 << (row_number() OVER (PARTITION BY model_name, tree_id, leaf_id, turning ORDER BY feature) - 1) AS player
    FROM turnings
    GROUP BY model_name, tree_id, leaf_id, turning, feature, leaf_value
), memberships AS (
    SELECT *, unnest(range(1 << n_players)) AS coalition
    FROM (SELECT *, count(*) OVER (PARTITION BY model_name, tree_id, leaf_id, turning) AS n_players FROM players)
), games AS (
    SELECT model_name, tree_id, leaf_id, turning, coalition, n_players, bit_count(coalition) AS size,
           bit_or(splits) AS path_splits, bit_or(lefts) AS path_lefts,
           any_value(leaf_value) * product(if(coalition & player > 0, passes, share)) AS worth
    FROM memberships
    GROUP BY model_name, tree_id, leaf_id, turning, coalition, n_players
), leaf_shapley AS (
    SELECT model_name, tree_id, path_splits, path_lefts, position,
           sum(worth / gamma(n_players + 1) * CASE WHEN coalition & player > 0
               THEN gamma(size) * gamma(n_players - size + 1)
               ELSE -gamma(size + 1) * gamma(n_players - size) END) AS part
    FROM games
    JOIN players USING (model_name, tree_id, leaf_id, turning)
    JOIN model_features USING (model_name, feature)
    GROUP BY ALL
), totals AS (
    SELECT row_id, position, sum(part) AS shap_value
    FROM (
        SELECT row_id, model_name, tree_id, path_splits, lefts & path_splits AS path_lefts
        FROM row_turns JOIN (SELECT DISTINCT model_name, tree_id, path_splits FROM games) USING (model_name, tree_id)
    )
    LEFT JOIN leaf_shapley USING (model_name, tree_id, path_splits, path_lefts)
    GROUP BY ALL
)
SELECT input_values.*, ifnull(shap_value, 0) AS shap_value FROM input_values LEFT JOIN totals USING (row_id, position)
