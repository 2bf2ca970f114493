-- uses: funnel_slices, tracked_deals
SELECT opportunity_id, true_cycle_start,
       max(stage_number) AS max_stage_reached,
       max(slice_start) AS last_stage_start,
       min(slice_start) FILTER (stage_number >= 2) AS first_left_suspect,
       (max(slice_start)::DATE - true_cycle_start::DATE)::INT AS cycle_length_days,
       (SELECT count(*) FROM stage_transitions moves
        WHERE moves.opportunity_id = funnel_slices.opportunity_id AND is_backward_move) AS backward_move_count
FROM funnel_slices SEMI JOIN tracked_deals USING (opportunity_id)
GROUP BY opportunity_id, true_cycle_start
