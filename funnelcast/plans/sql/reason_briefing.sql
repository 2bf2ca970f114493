-- uses: open_directions as directions, reason_bins
SELECT unnest(part), segment_reasons.* EXCLUDE (part), bin, reason_bins.n AS bin_n, mean_shap AS bin_mean_shap
FROM segment_reasons JOIN reason_bins USING (part, feature)
WHERE bin_rank = 1
