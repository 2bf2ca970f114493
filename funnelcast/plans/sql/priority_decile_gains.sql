-- uses: log_entries, resolved_entries
WITH placed AS (
    SELECT scored_at, opportunity_id, win_probability,
           10 * (row_number() OVER (PARTITION BY scored_at ORDER BY win_probability DESC, opportunity_id) - 1)
               // count(*) OVER (PARTITION BY scored_at) + 1 AS decile
    FROM log_entries
), deciles AS (
    SELECT scored_at, decile::INT AS decile, count(*) AS n, count(label_won) AS resolved,
           count(*) FILTER (label_won = 1) AS wins, min(placed.win_probability) AS min_probability
    FROM placed LEFT JOIN resolved_entries USING (scored_at, opportunity_id)
    GROUP BY 1, 2
)
SELECT *, sum(wins) OVER (PARTITION BY scored_at ORDER BY decile)
          / nullif(sum(wins) OVER (PARTITION BY scored_at), 0) AS cumulative_win_share
FROM deciles
