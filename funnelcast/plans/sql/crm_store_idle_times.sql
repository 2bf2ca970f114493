-- uses: tracked_deals, settled_deals, activities
WITH spans AS (
    SELECT opportunity_id, account_id, CASE label_won WHEN 1 THEN 'won' WHEN 0 THEN 'lost' ELSE 'open' END AS status,
           (SELECT max(stage_number) FROM funnel_slices own WHERE own.opportunity_id = deal.opportunity_id)
               AS max_stage_reached,
           deal.true_cycle_start::DATE AS first_day, ifnull(close_time::DATE, DATE '2026-11-16') AS last_day
    FROM tracked_deals deal JOIN opportunities USING (opportunity_id) LEFT JOIN settled_deals USING (opportunity_id)
    WHERE label_won IS NOT NULL OR opportunity_id NOT IN (SELECT opportunity_id FROM close_rows)
), touches AS (
    SELECT DISTINCT opportunity_id, moment::DATE AS day, true AS is_touch
    FROM spans JOIN activities USING (account_id)
    WHERE moment::DATE BETWEEN first_day AND last_day
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY opportunity_id ORDER BY day) AS gap
    FROM (FROM touches UNION ALL SELECT opportunity_id, unnest([first_day, last_day]), false FROM spans)
)
SELECT opportunity_id, account_id, status, max_stage_reached, (count(*) FILTER (is_touch))::INT AS touch_days,
       max(gap)::INT AS longest_idle_days,
       (last_day - ifnull(max(day) FILTER (is_touch), first_day))::INT AS final_idle_days
FROM spans JOIN gaps USING (opportunity_id)
WHERE first_day <= last_day
GROUP BY opportunity_id, account_id, status, max_stage_reached, first_day, last_day
