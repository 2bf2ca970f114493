-- uses: funnel_slices
-- Funnel slices of known deals, with the account whose activity counts for them.
SELECT row_number() OVER () AS visit_id, opportunity_id, account_id, stage_number, slice_start, slice_end
FROM funnel_slices JOIN opportunities USING (opportunity_id)
