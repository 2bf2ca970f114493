-- uses: resolved_entries
WITH counted AS (
    SELECT DISTINCT model_used, win_probability AS threshold,
           sum(label_won) OVER from_top AS hits, sum(1 - label_won) OVER from_top AS false_alarms,
           sum(label_won) OVER (PARTITION BY model_used) AS won,
           sum(1 - label_won) OVER (PARTITION BY model_used) AS lost
    FROM resolved_entries
    WINDOW from_top AS (PARTITION BY model_used ORDER BY win_probability DESC)
)
SELECT model_used, threshold, hits::BIGINT AS true_positives, false_alarms::BIGINT AS false_positives,
       hits / (hits + false_alarms) AS precision, if(won = 0, 0, hits / won) AS recall,
       if(lost = 0, 0, false_alarms / lost) AS false_positive_rate
FROM counted
