-- uses: log_entries, score_buckets
WITH runs AS (
    SELECT model_used, scored_at, list(opportunity_id) AS deals, list(win_probability) AS scores,
           lag(scored_at) OVER (PARTITION BY model_used ORDER BY scored_at) AS previous_scored_at
    FROM log_entries
    GROUP BY model_used, scored_at
), shares AS (
    SELECT model_used, scored_at, label,
           greatest(len([p FOR p IN scores IF p > above AND p <= up_to]) / len(scores), 0.0001) AS share
    FROM runs, score_buckets
)
SELECT run.model_used, run.scored_at, len(run.deals) AS n, list_avg(run.scores) AS mean_probability,
       run.previous_scored_at,
       if(previous.deals IS NULL, NULL, len(run.deals) - len(list_intersect(run.deals, previous.deals))) AS entered,
       len(previous.deals) - len(list_intersect(run.deals, previous.deals)) AS departed,
       (SELECT sum((q.share - p.share) * ln(q.share / p.share))
        FROM shares q JOIN shares p USING (model_used, label)
        WHERE q.model_used = run.model_used AND q.scored_at = run.scored_at
          AND p.scored_at = run.previous_scored_at) AS psi
FROM runs run
LEFT JOIN runs previous ON previous.model_used = run.model_used AND previous.scored_at = run.previous_scored_at
