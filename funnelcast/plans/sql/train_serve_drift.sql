-- uses: pool_and_open_rows as inputs, input_values
WITH sides AS (
    SELECT model_name, feature, is_category, value, category, period, weight
    FROM input_values JOIN inputs USING (row_id, model_name)
), deciles AS (
    SELECT model_name, feature, list_distinct([xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (
        SELECT model_name, feature, list(value ORDER BY value) AS xs
        FROM sides
        WHERE period = 'pool' AND value IS NOT NULL
        GROUP BY ALL
    )
), bins AS (
    SELECT model_name, feature,
           if(value IS NULL, category, ifnull(len([cut FOR cut IN cuts IF cut < value]), 0)::VARCHAR) AS bin,
           sum(if(period = 'pool', weight, 0)) AS in_pool, sum(if(period = 'open', weight, 0)) AS in_open
    FROM sides LEFT JOIN deciles USING (model_name, feature)
    GROUP BY 1, 2, 3
), shares AS (
    SELECT *, in_pool / sum(in_pool) OVER whole AS p, in_open / sum(in_open) OVER whole AS q
    FROM bins
    WINDOW whole AS (PARTITION BY model_name, feature)
    QUALIFY sum(in_pool) OVER whole > 0 AND sum(in_open) OVER whole > 0
)
SELECT model_name, feature, count(*)::INT AS n_bins,
       sum((greatest(q, 1e-4) - greatest(p, 1e-4)) * ln(greatest(q, 1e-4) / greatest(p, 1e-4))) AS psi,
       sum(if(bin IS NULL, p, 0)) AS pool_missing_share, sum(if(bin IS NULL, q, 0)) AS open_missing_share
FROM shares
GROUP BY ALL
