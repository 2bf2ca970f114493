-- uses: funnel_slices, tracked_deals, close_rows, settled_deals, white_space
WITH durations AS (
    SELECT regexp_replace(ifnull(any_value(vertical), 'Unknown'), (FROM white_space), '', 'g') AS vertical,
           stage_number, label_won,
           (ifnull(close_time::DATE, DATE '2026-11-16') - min(slice_start)::DATE)::INT AS duration_days
    FROM funnel_slices
    SEMI JOIN tracked_deals USING (opportunity_id)
    JOIN opportunities USING (opportunity_id)
    LEFT JOIN settled_deals USING (opportunity_id)
    WHERE stage_number >= 1 AND (label_won IS NOT NULL OR opportunity_id NOT IN (SELECT opportunity_id FROM close_rows))
    GROUP BY opportunity_id, stage_number, label_won, close_time
), days AS (
    SELECT vertical, stage_number, duration_days,
           (sum(count(*)) OVER (PARTITION BY vertical, stage_number ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (label_won = 1) AS won, count(*) FILTER (label_won = 0) AS lost,
           count(*) FILTER (label_won IS NULL) AS still_open
    FROM durations
    WHERE duration_days >= 0
    GROUP BY vertical, stage_number, duration_days
), survivors AS (
    SELECT *, product(1 - (won + lost) / at_risk) OVER curve AS open_probability,
           ifnull(product(1 - (won + lost) / at_risk) OVER (curve ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1)
               AS open_before
    FROM days
    WINDOW curve AS (PARTITION BY vertical, stage_number ORDER BY duration_days)
)
SELECT * EXCLUDE (open_before),
       sum(open_before * won / at_risk) OVER curve AS won_probability,
       sum(open_before * lost / at_risk) OVER curve AS lost_probability
FROM survivors
WINDOW curve AS (PARTITION BY vertical, stage_number ORDER BY duration_days)
