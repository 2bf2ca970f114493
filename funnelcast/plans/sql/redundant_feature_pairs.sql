-- uses: pool_rows as inputs, input_values
WITH pairs AS (
    SELECT model_name, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows,
           abs(corr(a.value, b.value)) AS abs_correlation
    FROM input_values a JOIN input_values b USING (row_id, model_name)
    WHERE a.feature < b.feature AND a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND abs_correlation >= 0.9
)
SELECT *,
       row_number() OVER (PARTITION BY model_name ORDER BY round(abs_correlation, 9) DESC, feature_a, feature_b)::INT
           AS rank,
       count(*) OVER (PARTITION BY model_name) AS redundant_pairs
FROM pairs
QUALIFY rank <= 30
