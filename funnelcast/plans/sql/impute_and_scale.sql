-- uses: model_rows as inputs, input_values
WITH numbers AS (
    SELECT model_name, opportunity_id, snapshot_age_days, period, feature, value
    FROM input_values JOIN inputs USING (row_id, model_name)
    WHERE NOT is_category
), fills AS (
    SELECT model_name, feature, median(value) AS fill_value
    FROM numbers
    WHERE period = 'pool' AND value IS NOT NULL
    GROUP BY ALL
), scales AS (
    SELECT model_name, feature, fill_value, avg(ifnull(value, fill_value)) AS center,
           if(min(value) = max(value), 1, stddev_pop(ifnull(value, fill_value))) AS spread
    FROM numbers JOIN fills USING (model_name, feature)
    WHERE period = 'pool'
    GROUP BY model_name, feature, fill_value
)
SELECT model_name, opportunity_id, snapshot_age_days, feature, value IS NULL AS was_missing, fill_value, center, spread,
       (ifnull(value, fill_value) - center) / spread AS scaled
FROM numbers JOIN scales USING (model_name, feature)
WHERE period = 'eval'
