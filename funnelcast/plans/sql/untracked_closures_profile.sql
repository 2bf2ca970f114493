-- uses: settled_deals, funnel_slices
SELECT opportunity_id IN (SELECT opportunity_id FROM funnel_slices) AS has_funnel_slice,
       count(*) AS n, avg(label_won) AS win_rate,
       count(*) FILTER (owner_name = 'DEAD QUEUE') / count(*) AS dead_queue_share,
       count(*) FILTER (close_time::DATE = true_cycle_start::DATE) / count(*) AS same_day_share,
       median((close_time::DATE - true_cycle_start::DATE)::DOUBLE) AS median_days_open
FROM opportunities JOIN settled_deals USING (opportunity_id)
GROUP BY 1
