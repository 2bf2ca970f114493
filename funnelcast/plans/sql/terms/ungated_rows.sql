-- uses: open_deals
SELECT row_number() OVER () AS row_id, 1::DOUBLE AS weight, * FROM open_deals WHERE NOT is_gated
