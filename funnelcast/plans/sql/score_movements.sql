-- uses: log_entries
SELECT entry.opportunity_id, entry.scored_at, previous.scored_at AS previous_scored_at,
       previous.win_probability AS previous_probability, entry.win_probability,
       entry.win_probability - previous.win_probability AS probability_change,
       (SELECT max(win_probability) FROM log_entries earlier
        WHERE earlier.opportunity_id = entry.opportunity_id
          AND earlier.scored_at <= entry.scored_at) AS peak_probability,
       CASE WHEN previous.win_probability <= 0.5 AND entry.win_probability > 0.5 THEN 'to_win'
            WHEN previous.win_probability > 0.5 AND entry.win_probability <= 0.5 THEN 'to_lose'
            ELSE 'none' END AS flip,
       CASE WHEN previous.model_used <> entry.model_used THEN 'rerouted'
            WHEN previous.model_trained_at <> entry.model_trained_at THEN 'retrained'
            ELSE 'none' END AS model_change
FROM log_entries entry
ASOF JOIN log_entries previous
  ON previous.opportunity_id = entry.opportunity_id AND previous.scored_at < entry.scored_at
