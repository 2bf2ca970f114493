-- uses: score_open_deals
SELECT * FROM score_open_deals WHERE rank <= 25
