-- uses: scenario_rows as inputs, scores
SELECT opportunity_id, changed.scenario, changed.model_name AS model_used, unchanged.win_probability,
       changed.win_probability AS scenario_probability,
       changed.win_probability - unchanged.win_probability AS probability_change,
       row_number() OVER (
           PARTITION BY opportunity_id ORDER BY round(changed.win_probability, 9) DESC, changed.scenario
       )::INT AS rank
FROM scores changed JOIN scores unchanged USING (opportunity_id)
WHERE changed.scenario <> 'unchanged' AND unchanged.scenario = 'unchanged'
