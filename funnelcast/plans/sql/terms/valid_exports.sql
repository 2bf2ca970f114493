-- Export rows whose id is unique within their export and whose label, if closed, is usable.
SELECT * FROM deal_exports
QUALIFY count(*) OVER (PARTITION BY export_kind, opportunity_id) = 1 AND (export_kind = 'open' OR label_won IN (0, 1))
