-- uses: historical_directions as directions, segment_reasons
SELECT part.*, * EXCLUDE (part) FROM segment_reasons
