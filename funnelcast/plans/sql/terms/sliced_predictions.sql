-- uses: scored_model_rows
SELECT {'model_name': model_name, 'slice_kind': kind,
        'slice_value': if(kind = 'vertical', vertical, ifnull(fy_quarter, 'Unknown'))} AS part,
       win_probability AS score, weight, label_won
FROM scored_model_rows, unnest(['quarter', 'vertical']) kinds(kind)
