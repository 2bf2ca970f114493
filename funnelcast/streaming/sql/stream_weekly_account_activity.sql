-- uses: completed_tasks, attended_meetings
SELECT account_id, date_trunc('week', moment)::DATE AS week_start, count(*) AS total_activity,
       count(*) FILTER (kind = 'Call') AS call_count, count(*) FILTER (kind = 'Meeting') AS meet_count,
       call_count / total_activity AS call_share, meet_count / total_activity AS meet_share
FROM (SELECT DISTINCT * FROM completed_tasks UNION ALL BY NAME SELECT * FROM attended_meetings)
WHERE account_id IS NOT NULL AND moment IS NOT NULL
GROUP BY 1, 2
