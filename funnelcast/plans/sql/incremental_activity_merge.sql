-- uses: account_visits, completed_tasks
SELECT opportunity_id, stage_number, count(*) AS task_total, count(*) FILTER (kind = 'Call') AS call_total,
       count(*) FILTER (created_date >= TIMESTAMP '2026-09-01') AS merged_total
FROM account_visits JOIN completed_tasks USING (account_id)
WHERE moment BETWEEN slice_start AND slice_end
GROUP BY ALL
