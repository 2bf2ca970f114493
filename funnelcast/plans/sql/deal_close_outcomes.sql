-- uses: settled_deals
SELECT opportunity_id, close_time AS true_close_date, label_won,
       (reason_won_lost IS NOT DISTINCT FROM 'AUTO-CLOSED: PAST DUE')::INT AS is_auto_closed,
       if(label_won = 1, 'Won', if(is_auto_closed = 1, 'AutoClosed', 'Lost')) AS outcome_type,
       true_close_fy, true_close_quarter_num, fy_quarter
FROM opportunities JOIN settled_deals USING (opportunity_id)
