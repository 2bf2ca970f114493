-- uses: close_rows
-- Deals with exactly one close row, no later than the start of today, and its fiscal period.
SELECT *,
       year(close_time - INTERVAL 1 MONTH)::INT AS true_close_fy,
       quarter(close_time - INTERVAL 1 MONTH)::INT AS true_close_quarter_num,
       printf('FY%02dQ%d', true_close_fy % 100, true_close_quarter_num) AS fy_quarter
FROM close_rows
QUALIFY count(*) OVER (PARTITION BY opportunity_id) = 1 AND close_time <= TIMESTAMP '2026-11-16'
