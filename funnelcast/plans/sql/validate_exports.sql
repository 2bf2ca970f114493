-- uses: valid_exports
SELECT export_kind, count(*) AS n_rows, count(DISTINCT opportunity_id) AS n_deals, n_rows - n_deals AS duplicate_rows,
       count(*) FILTER (export_kind = 'closed' AND (label_won IN (0, 1)) IS NOT TRUE) AS bad_label_rows,
       n_rows - count(valid.opportunity_id) AS rejected_rows, count(valid.opportunity_id) AS valid_rows,
       count(DISTINCT opportunity_id) FILTER (kinds = 2) AS deals_in_both, rejected_rows = 0 AS passed
FROM (SELECT *, count(DISTINCT export_kind) OVER (PARTITION BY opportunity_id) AS kinds FROM deal_exports)
LEFT JOIN (SELECT export_kind, opportunity_id FROM valid_exports) valid USING (export_kind, opportunity_id)
GROUP BY export_kind
