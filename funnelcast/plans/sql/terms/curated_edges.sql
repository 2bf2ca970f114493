-- The value ranges that the business has fixed.
SELECT feature, edges::DOUBLE[] AS edges
FROM (VALUES
    ('active_contact_count', [0, 1, 3, 6, 1e9]),
    ('pct_contacts_can_contact', [0, 0.5, 0.99, 1.01]),
    ('prior_account_win_count', [0, 1, 2, 5, 1e9]),
    ('days_in_suspect', [0, 30, 60, 90, 180, 1e9]),
    ('cycle_length_days', [0, 30, 60, 90, 180, 1e9]),
    ('amount', [0, 1, 5000, 100000, 750000, 1e12]),
    ('max_stage_reached', [1, 2, 3, 4, 5, 6]),
    ('is_remote_geo', [-0.5, 0.5, 1.5]),
    ('acct_meet_share', [0, 0.01, 0.3, 0.6, 1.01]),
    ('acct_call_share', [0, 0.01, 0.3, 0.6, 1.01])
) ranges(feature, edges)
