-- Meetings that took place, at their effective time.
SELECT account_id, 'Meeting' AS kind, ifnull(activity_date::TIMESTAMP, created_date) AS moment, created_date
FROM meetings
WHERE event_status = 'Attended'
