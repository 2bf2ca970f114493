-- uses: log_entries, settled_deals
-- Entries from before the day on which their deal closed.
SELECT log_entries.*, label_won, close_time::DATE - scored_at AS lead_days
FROM log_entries JOIN settled_deals USING (opportunity_id)
WHERE scored_at < close_time::DATE
