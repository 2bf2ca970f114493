-- uses: clean_rows
-- The open ones of the `raw_rows`, clean, gated and routed.
SELECT *, ifnull(owner_is_active = 0 AND owner_is_non_human = 0, false) AS is_gated,
       CASE WHEN is_gated THEN NULL WHEN max_stage_reached <= 1 THEN 'suspect' ELSE 'prospect_plus' END AS model_name,
       least(365, greatest(0, ifnull(days_open, 0))) AS days_in_suspect
FROM clean_rows
WHERE export_kind = 'open'
