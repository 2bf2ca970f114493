-- uses: tracked_deals, close_rows
SELECT opportunity_id, account_id, true_cycle_start,
       (SELECT count(*)
        FROM close_rows JOIN opportunities other USING (opportunity_id)
        WHERE label_won = 1 AND other.account_id = deal.account_id AND other.opportunity_id <> deal.opportunity_id
          AND close_time < tracked_deals.true_cycle_start) AS prior_account_win_count
FROM opportunities deal JOIN tracked_deals USING (opportunity_id)
