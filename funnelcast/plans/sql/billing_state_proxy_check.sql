-- uses: closed_deals
WITH deals AS (
    SELECT billing_state AS state, ifnull(initiative, '(no initiative)') AS campaign, label_won,
           avg(label_won) OVER (PARTITION BY campaign) AS campaign_rate,
           count(*) OVER (PARTITION BY state, campaign) AS alike
    FROM closed_deals
    WHERE period = 'pool'
)
SELECT state, count(*) AS n, avg(label_won) AS win_rate, avg(campaign_rate) AS expected_win_rate,
       first(campaign ORDER BY alike DESC, campaign) AS top_initiative, max(alike) / n AS top_initiative_share,
       n < 30 AS low_confidence
FROM deals
GROUP BY state
