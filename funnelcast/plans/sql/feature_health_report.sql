-- uses: pool_rows as inputs, input_values
SELECT model_name, feature, count(*) AS n_rows, count(DISTINCT opportunity_id) AS n_deals,
       count(DISTINCT opportunity_id) FILTER (label_won = 1) AS won_deals,
       won_deals / if(model_name = 'suspect', 17, 64) AS events_per_feature,
       if(is_category, NULL, count(*) FILTER (value = 0) / n_rows) AS zero_share,
       NOT is_category AND zero_share >= 0.98 AS is_sparse,
       if(is_category, 0, count(*) FILTER (value IS NULL) / n_rows) AS missing_share,
       missing_share >= 0.5 AS is_mostly_missing,
       if(is_category, count(DISTINCT category), NULL) AS cardinality
FROM input_values JOIN inputs USING (row_id, model_name)
GROUP BY model_name, feature, is_category
