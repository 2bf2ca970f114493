-- uses: valid_exports as raw_rows, clean_rows
SELECT * REPLACE (ifnull(is_auto_closed, 0) AS is_auto_closed),
       CASE WHEN label_won = 1 THEN 'Won' WHEN is_auto_closed = 1 THEN 'AutoClosed' ELSE 'Lost' END AS outcome_type,
       printf('FY%02dQ%d', true_close_fy % 100, true_close_quarter_num) AS fy_quarter,
       CASE WHEN true_close_date < TIMESTAMP '2026-08-01' THEN 'pool'
            WHEN true_close_date < TIMESTAMP '2026-11-01' THEN 'eval'
            ELSE 'outside' END AS period
FROM clean_rows
WHERE export_kind = 'closed'
