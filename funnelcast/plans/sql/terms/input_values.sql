-- uses: model_features
-- One row per row of `inputs` and feature of its model.
WITH numbers AS (
    SELECT row_id, model_name,
           COLUMNS('^(acct_.*|.*_count|headcount|is_remote_geo|pct_.*|amount|max_stage.*|cycle_.*|days_in_suspect)$')
               ::DOUBLE AS '\0'
    FROM inputs
), texts AS (
    SELECT row_id, model_name, vertical, sector, dominant_lead_source, record_type_name, amount_bucket FROM inputs
)
SELECT row_id, model_name, feature, position, is_category, value, category,
       if(list_contains(known, category), category, NULL) AS known_category
FROM (
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, model_name))))
    UNION ALL BY NAME
    FROM texts UNPIVOT (category FOR feature IN (COLUMNS(* EXCLUDE (row_id, model_name))))
)
JOIN model_features USING (model_name, feature)
