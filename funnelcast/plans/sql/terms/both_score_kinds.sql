-- uses: scored_model_rows
SELECT {'model_name': model_name, 'period': period, 'score_kind': kind} AS part,
       if(kind = 'raw', raw_score, win_probability) AS score, weight, label_won
FROM scored_model_rows, unnest(['raw', 'calibrated']) kinds(kind)
WHERE period <> 'outside'
