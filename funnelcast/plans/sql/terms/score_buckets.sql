-- The buckets in which scores are reported; each includes its upper edge.
SELECT unnest(['<1%', '1-5%', '5-10%', '10-25%', '25-50%', '50-75%', '75-100%']) AS label,
       unnest([-1, 0.01, 0.05, 0.1, 0.25, 0.5, 0.75])::DOUBLE AS above,
       unnest([0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 1])::DOUBLE AS up_to
