SELECT opportunity_id, account_id, vertical, sector, initiative, headcount, amount,
       (SELECT min(record_type_name) FROM record_details details
        WHERE details.opportunity_id = deals.opportunity_id) AS record_type_name,
       upper(trim(billing_state, ' ')) AS billing_state,
       (owner_name IS NOT DISTINCT FROM 'REMOTE GEO')::INT AS is_remote_geo,
       CASE WHEN amount > 750000 THEN '750K+' WHEN amount > 100000 THEN '100K-750K' WHEN amount > 5000 THEN '5K-100K'
            WHEN amount <> 0 THEN '1-5K' ELSE '$0' END AS amount_bucket
FROM (
    SELECT * REPLACE (nullif(amount, 'NaN') AS amount, nullif(headcount, 'NaN') AS headcount) FROM opportunities
) deals
LEFT JOIN accounts USING (account_id)
