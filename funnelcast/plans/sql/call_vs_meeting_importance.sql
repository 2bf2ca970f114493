-- uses: explain_model_importance
SELECT count(*) FILTER (feature ILIKE '%call%')::INT AS call_features,
       count(*) FILTER (feature ILIKE '%meet%')::INT AS meet_features,
       sum(mean_abs_shap) FILTER (feature ILIKE '%call%') AS call_importance,
       sum(mean_abs_shap) FILTER (feature ILIKE '%meet%') AS meet_importance,
       if(call_importance = 0, 'infinity'::DOUBLE, meet_importance / call_importance) AS meet_to_call_ratio
FROM explain_model_importance
WHERE model_name = 'prospect_plus'
HAVING count(*) > 0
