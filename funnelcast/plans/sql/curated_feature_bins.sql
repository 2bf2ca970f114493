-- uses: curated_numbers as members, binned
WITH wording(features, labels) AS (VALUES
    (['active_contact_count'], ['no contact', '1 or 2', '3 to 5', '6 or more']),
    (['pct_contacts_can_contact'], ['under half', 'half or more', 'all']),
    (['prior_account_win_count'], ['no earlier win', '1 win', '2 to 4 wins', '5 wins or more']),
    (['days_in_suspect', 'cycle_length_days'],
     ['under 30 days', '30 to 59 days', '60 to 89 days', '90 to 179 days', '180 days or more']),
    (['amount'], ['no amount', 'under $5K', '$5K to $100K', '$100K to $750K', '$750K or more']),
    (['max_stage_reached'], ['Suspect', 'Prospect', 'Engaged', 'Negotiating', 'Contracting']),
    (['is_remote_geo'], ['other owner', 'remote queue']),
    (['acct_meet_share', 'acct_call_share'], ['under 1%', '1% to 30%', '30% to 60%', '60% or more'])
)
SELECT part AS model_name, feature, bin, ifnull(labels[try_cast(bin AS INT)], bin) AS bin_label,
       count(*) AS n, weighted_avg(label_won, weight) AS win_rate
FROM binned JOIN inputs USING (row_id) JOIN wording ON list_contains(features, feature)
GROUP BY 1, 2, 3, 4
