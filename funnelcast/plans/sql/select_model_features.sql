-- uses: pool_rows as inputs, input_values
SELECT model_name, feature, count(DISTINCT (value, category)) >= 2 AS selected,
       if(selected, row_number() OVER (PARTITION BY model_name, selected ORDER BY listed.position), NULL)::INT
           AS position
FROM model_features listed LEFT JOIN input_values USING (model_name, feature)
GROUP BY model_name, feature, listed.position
