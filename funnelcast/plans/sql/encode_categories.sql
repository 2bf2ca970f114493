-- uses: pool_and_open_rows as inputs, input_values
WITH texts AS (
    SELECT input_values.*, opportunity_id, period FROM input_values JOIN inputs USING (row_id) WHERE is_category
), vocabulary AS (
    SELECT model_name, feature, category,
           row_number() OVER (PARTITION BY model_name, feature ORDER BY category)::INT - 1 AS code,
           row_number() OVER (PARTITION BY model_name ORDER BY position, category)::INT - 1 AS one_hot_position
    FROM (SELECT DISTINCT model_name, feature, position, category FROM texts WHERE period = 'pool')
)
SELECT opportunity_id, feature, model_name, category AS category_value, code, one_hot_position,
       (SELECT count(*)::INT FROM vocabulary known
        WHERE known.model_name = texts.model_name AND known.feature = texts.feature) AS vocabulary_size
FROM texts LEFT JOIN vocabulary USING (model_name, feature, category)
WHERE period = 'open'
