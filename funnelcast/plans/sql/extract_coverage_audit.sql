-- uses: close_rows, funnel_slices, tracked_deals
WITH closes AS (
    SELECT opportunity_id, count(*) AS n, any_value(close_time) AS close_time, any_value(label_won) AS label_won
    FROM close_rows
    GROUP BY ALL
), deals AS (
    SELECT *, CASE WHEN opportunity_id NOT IN (SELECT opportunity_id FROM funnel_slices) THEN 'no_funnel_slice'
                   WHEN opportunity_id NOT IN (SELECT opportunity_id FROM tracked_deals) THEN 'several_cycle_starts'
              END AS untracked
    FROM opportunities LEFT JOIN closes USING (opportunity_id)
)
SELECT opportunity_id,
       CASE WHEN n IS NULL THEN 'no_close_row'
            WHEN n > 1 THEN 'several_close_rows'
            WHEN (close_time <= TIMESTAMP '2026-11-16') IS NOT TRUE THEN 'not_yet_closed'
            WHEN untracked IS NOT NULL THEN untracked
            WHEN label_won = 0 AND initiative IS NULL THEN 'loss_without_initiative'
            WHEN label_won = 0 AND initiative = 'Dormant Regions' THEN 'excluded_initiative'
            ELSE 'included' END AS closed_status,
       CASE WHEN stage_name IS NULL THEN 'no_stage_name'
            WHEN trim(stage_name, ' ') IN ('Closed Won / Implemented', 'Closed Lost.') THEN 'closed_stage_name'
            ELSE ifnull(untracked, 'included') END AS open_status,
       CASE WHEN closed_status = 'included' AND open_status = 'included' THEN 'both'
            WHEN closed_status = 'included' THEN 'closed'
            WHEN open_status = 'included' THEN 'open'
            ELSE 'neither' END AS coverage
FROM deals
