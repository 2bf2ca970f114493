-- uses: settled_deals, deal_stage_progress, white_space
SELECT regexp_replace(ifnull(vertical, 'Unknown'), (FROM white_space), '', 'g') AS vertical, fy_quarter,
       stage_number::INT AS stage_number, count(*) AS reached,
       count(*) FILTER (max_stage_reached > stage_number) AS advanced,
       count(*) FILTER (label_won = 1) AS won, avg(label_won) AS win_rate
FROM opportunities
JOIN settled_deals USING (opportunity_id)
JOIN deal_stage_progress USING (opportunity_id)
JOIN generate_series(1, 5) stages(stage_number) ON stage_number <= max_stage_reached
GROUP BY 1, 2, 3
