-- uses: valid_exports as raw_rows, ungated_rows
SELECT * FROM ungated_rows
