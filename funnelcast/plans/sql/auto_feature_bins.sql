-- uses: free_numbers as members, binned
SELECT model_name, feature, bin, count(*) AS n, min(value) AS min_value, max(value) AS max_value
FROM binned
GROUP BY ALL
