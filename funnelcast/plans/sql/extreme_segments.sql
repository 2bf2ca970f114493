-- uses: segment_risk_summary
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY sign * round(avg_win_prob, 9), vertical, initiative)::INT
           AS rank,
       vertical, initiative, n, avg_win_prob
FROM segment_risk_summary, (VALUES ('riskiest', 1), ('strongest', -1)) lists(list_name, sign)
WHERE n >= 15
QUALIFY rank <= 15
