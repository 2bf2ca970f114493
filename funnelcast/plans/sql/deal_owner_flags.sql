WITH spellings AS (
    SELECT unnest(['true', 't', 'yes', 'y', 'on', '1']) AS word, 1 AS flag
    UNION ALL SELECT unnest(['false', 'f', 'no', 'n', 'off', '0']), 0
)
SELECT opportunity_id, owner_name,
       (owner_name IS NOT DISTINCT FROM 'DEAD QUEUE')::INT AS is_dead_queue,
       ifnull(contains(upper(owner_name), 'PROSPECT DESK'), false)::INT AS is_prospect_desk,
       active.flag AS owner_is_active, non_human.flag AS owner_is_non_human,
       ifnull(active.flag + non_human.flag = 0, false) AS is_inactive_human
FROM opportunities
LEFT JOIN crm_users ON user_id = owner_id
LEFT JOIN spellings active ON active.word = lower(is_active)
LEFT JOIN spellings non_human ON non_human.word = lower(is_non_human_user)
