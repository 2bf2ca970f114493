-- uses: white_space, state_spellings
SELECT account_id, billing_state, ifnull(state, 'OTHER') AS state
FROM accounts
LEFT JOIN state_spellings ON spelling = upper(regexp_replace(ifnull(billing_state, ''), (FROM white_space), '', 'g'))
