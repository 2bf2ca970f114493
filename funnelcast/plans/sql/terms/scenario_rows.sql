-- uses: open_rows
-- Each scored deal as it is and under each scenario that applies to it, with the derived numbers worked out anew.
WITH changed AS (
    SELECT * EXCLUDE (acct_total_activity) REPLACE (
        active_contact_count + (scenario = 'executive_contact')::INT AS active_contact_count,
        jobcat_executive_count + (scenario = 'executive_contact')::INT AS jobcat_executive_count,
        CASE WHEN scenario <> 'executive_contact' THEN pct_contacts_can_contact
             WHEN pct_contacts_can_contact IS NULL OR active_contact_count <= 0 THEN 1
             ELSE (pct_contacts_can_contact * active_contact_count + 1) / (active_contact_count + 1)
        END AS pct_contacts_can_contact,
        acct_call_count_stage2 + (scenario = 'call' AND max_stage_reached = 2)::INT AS acct_call_count_stage2,
        acct_call_count_stage3 + (scenario = 'call' AND max_stage_reached = 3)::INT AS acct_call_count_stage3,
        acct_call_count_stage4 + (scenario = 'call' AND max_stage_reached = 4)::INT AS acct_call_count_stage4,
        acct_call_count_stage5 + (scenario = 'call' AND max_stage_reached = 5)::INT AS acct_call_count_stage5,
        acct_meet_count_stage2 + (scenario = 'meeting' AND max_stage_reached = 2)::INT AS acct_meet_count_stage2,
        acct_meet_count_stage3 + (scenario = 'meeting' AND max_stage_reached = 3)::INT AS acct_meet_count_stage3,
        acct_meet_count_stage4 + (scenario = 'meeting' AND max_stage_reached = 4)::INT AS acct_meet_count_stage4,
        acct_meet_count_stage5 + (scenario = 'meeting' AND max_stage_reached = 5)::INT AS acct_meet_count_stage5,
        if(scenario = 'wait_30_days', least(days_in_suspect + 30, 365), days_in_suspect) AS days_in_suspect)
    FROM open_rows, unnest(['unchanged', 'executive_contact', 'call', 'meeting', 'wait_30_days']) scenarios(scenario)
    WHERE CASE WHEN scenario IN ('call', 'meeting') THEN max_stage_reached BETWEEN 2 AND 5
               WHEN scenario = 'wait_30_days' THEN model_name = 'suspect' ELSE true END
)
SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(acct_.*_share.*|row_id)$')),
    list_sum([*COLUMNS('_count_stage')]) AS acct_total_activity,
    list_sum([*COLUMNS('call_count_stage')]) / nullif(acct_total_activity, 0) AS acct_call_share,
    list_sum([*COLUMNS('meet_count_stage')]) / nullif(acct_total_activity, 0) AS acct_meet_share,
    acct_call_count_stage1 / nullif(list_sum([*COLUMNS('_count_stage1')]), 0) AS acct_call_share_stage1,
    acct_call_count_stage2 / nullif(list_sum([*COLUMNS('_count_stage2')]), 0) AS acct_call_share_stage2,
    acct_call_count_stage3 / nullif(list_sum([*COLUMNS('_count_stage3')]), 0) AS acct_call_share_stage3,
    acct_call_count_stage4 / nullif(list_sum([*COLUMNS('_count_stage4')]), 0) AS acct_call_share_stage4,
    acct_call_count_stage5 / nullif(list_sum([*COLUMNS('_count_stage5')]), 0) AS acct_call_share_stage5,
    acct_meet_count_stage1 / nullif(list_sum([*COLUMNS('_count_stage1')]), 0) AS acct_meet_share_stage1,
    acct_meet_count_stage2 / nullif(list_sum([*COLUMNS('_count_stage2')]), 0) AS acct_meet_share_stage2,
    acct_meet_count_stage3 / nullif(list_sum([*COLUMNS('_count_stage3')]), 0) AS acct_meet_share_stage3,
    acct_meet_count_stage4 / nullif(list_sum([*COLUMNS('_count_stage4')]), 0) AS acct_meet_share_stage4,
    acct_meet_count_stage5 / nullif(list_sum([*COLUMNS('_count_stage5')]), 0) AS acct_meet_share_stage5,
    row_number() OVER () AS row_id
FROM changed
