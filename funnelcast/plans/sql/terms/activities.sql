-- uses: completed_tasks, attended_meetings
SELECT * FROM completed_tasks UNION ALL BY NAME SELECT * FROM attended_meetings
