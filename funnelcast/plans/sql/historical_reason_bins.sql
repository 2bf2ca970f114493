-- uses: historical_directions as directions, reason_bins
SELECT part.*, * EXCLUDE (part) FROM reason_bins
