-- uses: resolved_entries
SELECT model_used,
       list_max([days FOR days IN [0, 30, 60, 90, 180] IF days <= lead_days]) AS lead_from,
       list_min([k FOR k IN range(1, 11) IF win_probability <= k / 10])::INT AS bin,
       count(*) AS n, count(DISTINCT opportunity_id) AS n_deals,
       avg(win_probability) AS mean_predicted, avg(label_won) AS actual_win_rate
FROM resolved_entries
GROUP BY 1, 2, 3
