-- uses: account_visits, completed_tasks
WITH credited AS (
    SELECT task.account_id, task_id, count(visit_id) AS credits
    FROM (SELECT DISTINCT * FROM completed_tasks WHERE account_id IS NOT NULL) task
    LEFT JOIN account_visits visit ON visit.account_id = task.account_id AND moment BETWEEN slice_start AND slice_end
    GROUP BY ALL
)
SELECT account_id, count(*) AS n_tasks, count(*) FILTER (credits = 0) AS uncredited,
       count(*) FILTER (credits = 1) AS credited_once, count(*) FILTER (credits > 1) AS credited_often,
       sum(credits)::BIGINT AS total_credits, max(credits) AS max_credits
FROM credited
GROUP BY account_id
