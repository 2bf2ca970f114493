-- uses: closed_deals
-- Weighted snapshots of every deal for the early-stage model, and advanced deals once for the other.
SELECT row_number() OVER () AS row_id, *, snapshot_age_days AS days_in_suspect
FROM (
    SELECT 'suspect' AS model_name, age::INT AS snapshot_age_days,
           1 / count(*) OVER (PARTITION BY opportunity_id) AS weight, closed_deals.*
    FROM closed_deals JOIN generate_series(0, 360, 30) ages(age) ON age = 0 OR age < days_in_suspect_total
    UNION ALL
    SELECT 'prospect_plus', 0, 1, * FROM closed_deals WHERE max_stage_reached >= 2
)
