-- Finished outreach tasks at their effective time.
SELECT task_id, account_id, subtype AS kind, ifnull(activity_date::TIMESTAMP, created_date) AS moment, created_date
FROM tasks
WHERE contains(upper(status), 'COMPLETED') AND subtype IN ('Task', 'Cadence', 'ListEmail', 'Email', 'Call')
