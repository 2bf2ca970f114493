WITH landed(table_name, whole_row, parent_id, parent_exists) AS (
    SELECT 'opportunities', to_json(t), account_id, account_id IN (SELECT account_id FROM accounts) FROM opportunities t
    UNION ALL SELECT 'contacts', to_json(t), account_id, account_id IN (SELECT account_id FROM accounts) FROM contacts t
    UNION ALL SELECT 'tasks', to_json(t), account_id, account_id IN (SELECT account_id FROM accounts) FROM tasks t
    UNION ALL SELECT 'meetings', to_json(t), account_id, account_id IN (SELECT account_id FROM accounts) FROM meetings t
    UNION ALL
    SELECT name, whole_row, opportunity_id, opportunity_id IN (SELECT opportunity_id FROM opportunities)
    FROM (
        SELECT 'stage_history' AS name, to_json(t) AS whole_row, opportunity_id FROM stage_history t
        UNION ALL SELECT 'stage_transitions', to_json(t), opportunity_id FROM stage_transitions t
        UNION ALL SELECT 'record_details', to_json(t), opportunity_id FROM record_details t
    )
)
SELECT table_name, count(whole_row) AS n_rows, n_rows - count(DISTINCT whole_row) AS repeated_rows,
       count(whole_row) FILTER (parent_id IS NULL) AS null_parent_rows,
       count(parent_id) FILTER (NOT parent_exists) AS orphan_rows,
       ifnull(max(siblings), 0) AS max_rows_per_parent
FROM unnest(['opportunities', 'contacts', 'tasks', 'meetings', 'stage_history', 'stage_transitions', 'record_details'])
    AS children(table_name)
LEFT JOIN (SELECT *, count(parent_id) OVER (PARTITION BY table_name, parent_id) AS siblings FROM landed)
    USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'accounts', count(*), count(*) - count(DISTINCT t), NULL, NULL, NULL FROM accounts t
UNION ALL SELECT 'crm_users', count(*), count(*) - count(DISTINCT t), NULL, NULL, NULL FROM crm_users t
