-- uses: pool_rows as inputs
SELECT row_id, if(label_won = 1, 'win', 'loss') AS direction FROM inputs
