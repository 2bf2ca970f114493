-- uses: curated_edges
-- The `members` with their bin. Bins that are found from the data are fitted per `part` and feature.
WITH groups AS (
    SELECT part, feature, list(value ORDER BY value) AS sorted, count(DISTINCT value) <= 4 AS few,
           avg((value = 0)::INT) >= 0.5 AS mostly_zero
    FROM members ANTI JOIN curated_edges USING (feature)
    WHERE value IS NOT NULL
    GROUP BY ALL
), to_cut AS (
    SELECT *, if(mostly_zero, [x FOR x IN sorted IF x > 0], sorted) AS xs, if(mostly_zero, 3, 4) AS parts FROM groups
), quantiles AS (
    SELECT *, [xs[p // parts + 1] + (p % parts) / parts * (xs[(p + parts - 1) // parts + 1] - xs[p // parts + 1])
               FOR p IN [k * (len(xs) - 1) FOR k IN range(1, parts)]] AS inner_cuts
    FROM to_cut
), cut_values AS (
    SELECT part, feature, unnest(list_distinct(sorted)) AS value,
           CASE WHEN few THEN list_distinct(sorted)
                WHEN mostly_zero AND list_unique(xs) < 3 THEN [0]
                ELSE if(mostly_zero, [0], []) || [cut FOR cut IN inner_cuts IF cut > xs[1]] END AS cuts
    FROM quantiles
), numbered AS (
    SELECT part, feature, value,
           dense_rank() OVER (PARTITION BY part, feature ORDER BY len([c FOR c IN cuts IF c < value])) AS found_bin
    FROM cut_values
)
SELECT members.*,
       coalesce(known_category, found_bin::VARCHAR,
                if(value >= edges[1] AND value < edges[-1], len([e FOR e IN edges IF e <= value])::VARCHAR, NULL),
                'Missing / no data') AS bin
FROM members LEFT JOIN numbered USING (part, feature, value) LEFT JOIN curated_edges USING (feature)
