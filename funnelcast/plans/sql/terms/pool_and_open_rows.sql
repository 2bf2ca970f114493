-- uses: pool_rows, open_rows
SELECT * FROM pool_rows UNION ALL BY NAME SELECT * REPLACE (-row_id AS row_id), 'open' AS period FROM open_rows
