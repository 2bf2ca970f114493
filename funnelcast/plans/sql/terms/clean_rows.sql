-- uses: white_space, state_spellings
-- The `raw_rows` of an export with clean values and derived numbers.
WITH parsed AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '_count|^is_remote_geo$') AND c NOT IN (
               'vertical', 'sector', 'dominant_lead_source', 'record_type_name', 'amount_bucket', 'billing_state',
               'headcount', 'amount', 'pct_contacts_can_contact', 'spelling', 'state')),
           nullif(COLUMNS('^(headcount|amount|pct_contacts_can_contact)$'), 'NaN') AS '\0',
           regexp_replace(
               ifnull(COLUMNS('^(vertical|sector|dominant_lead_source|record_type_name|amount_bucket)$'), 'Unknown'),
               (FROM white_space), '', 'g') AS '\0',
           ifnull(state, 'OTHER') AS billing_state,
           try_cast(regexp_extract(
               COLUMNS('^(.*_count.*|is_remote_geo)$')::VARCHAR, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
           ) AS DOUBLE) AS '\0'
    FROM raw_rows
    LEFT JOIN state_spellings
      ON spelling = upper(regexp_replace(ifnull(billing_state, ''), (FROM white_space), '', 'g'))
), filled AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '_count|^is_remote_geo$')),
           CASE WHEN isfinite(COLUMNS('^(.*_count.*|is_remote_geo)$'))
                THEN COLUMNS('^(.*_count.*|is_remote_geo)$') ELSE 0 END AS '\0'
    FROM parsed
)
SELECT *,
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
       acct_meet_count_stage5 / nullif(list_sum([*COLUMNS('_count_stage5')]), 0) AS acct_meet_share_stage5
FROM filled
