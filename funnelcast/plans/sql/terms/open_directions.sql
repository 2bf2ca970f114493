-- uses: open_rows as inputs, scores
SELECT row_id, if(win_probability > 0.5, 'win', 'loss') AS direction FROM scores WHERE win_probability <> 0.5
