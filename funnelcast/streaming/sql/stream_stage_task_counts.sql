-- uses: account_visits, completed_tasks
SELECT opportunity_id, stage_number, kind AS subtype, count(*) AS n_tasks, max(moment) AS last_activity
FROM account_visits JOIN (SELECT DISTINCT * FROM completed_tasks) USING (account_id)
WHERE moment BETWEEN slice_start AND slice_end
GROUP BY ALL
