-- uses: week_ends as run_days, replayed_exports as raw_rows, ungated_rows as inputs, scores, attributions
WITH deals AS (
    SELECT opportunity_id, earlier.row_id AS row_before, later.row_id AS row_after,
           earlier.model_name AS model_before, later.model_name AS model_after,
           earlier.win_probability AS probability_before, later.win_probability AS probability_after
    FROM scores earlier JOIN scores later USING (opportunity_id)
    WHERE earlier.as_of < later.as_of
), changes AS (
    SELECT opportunity_id, feature, ifnull(later.shap_value, 0) - ifnull(earlier.shap_value, 0) AS shap_change,
           earlier.row_id IS NULL OR later.row_id IS NULL OR earlier.value IS DISTINCT FROM later.value
               OR earlier.category IS DISTINCT FROM later.category AS value_changed
    FROM (SELECT opportunity_id, attributions.* FROM deals JOIN attributions ON row_id = row_before) earlier
    FULL JOIN (SELECT opportunity_id, attributions.* FROM deals JOIN attributions ON row_id = row_after) later
        USING (opportunity_id, feature)
)
SELECT opportunity_id, feature,
       (row_number() OVER (PARTITION BY opportunity_id ORDER BY round(abs(shap_change), 9) DESC, feature))::INT AS rank,
       shap_change, value_changed, model_before, model_after, probability_before, probability_after
FROM changes JOIN deals USING (opportunity_id)
WHERE abs(shap_change) > 1e-6
QUALIFY rank <= 5
