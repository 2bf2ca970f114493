SELECT model_name, unnest(nodes, max_depth := 2) FROM saved_models
