-- Each model's features in their order, with the vocabulary of those that are categories.
SELECT model_name, feature, list_position(feature_columns, feature) AS position, known, known IS NOT NULL AS is_category
FROM (SELECT model_name, feature_columns, unnest(feature_columns) AS feature FROM saved_models)
LEFT JOIN (SELECT model_name, unnest(categories, max_depth := 2) FROM saved_models) USING (model_name, feature)
