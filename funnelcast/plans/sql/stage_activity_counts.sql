-- uses: account_visits, activities
SELECT opportunity_id, stage_number, count(DISTINCT visit_id) AS visits,
       count(*) FILTER (kind = 'Task') AS task_count,
       count(*) FILTER (kind = 'Cadence') AS cadence_count,
       count(*) FILTER (kind = 'ListEmail') AS listemail_count,
       count(*) FILTER (kind = 'Email') AS email_count,
       count(*) FILTER (kind = 'Call') AS call_count,
       count(*) FILTER (kind = 'Meeting') AS meet_count
FROM account_visits visit
LEFT JOIN activities ON activities.account_id = visit.account_id AND moment BETWEEN slice_start AND slice_end
GROUP BY ALL
