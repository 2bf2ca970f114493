-- uses: open_directions, attributions
WITH ordered AS (
    SELECT row_id, direction,
           list({'name': feature, 'shap': shap_value}
                ORDER BY round(shap_value, 9) * if(direction = 'win', -1, 1), feature) AS reasons
    FROM attributions JOIN open_directions USING (row_id)
    GROUP BY ALL
)
SELECT opportunity_id, direction, model_name AS model_used, account_id, vertical,
       ifnull(initiative, '(no initiative)') AS initiative, current_stage_name, win_probability,
       reasons[1].name AS reason_1, reasons[1].shap AS reason_1_shap,
       reasons[2].name AS reason_2, reasons[2].shap AS reason_2_shap,
       reasons[3].name AS reason_3, reasons[3].shap AS reason_3_shap,
       reasons[4].name AS reason_4, reasons[4].shap AS reason_4_shap,
       reasons[5].name AS reason_5, reasons[5].shap AS reason_5_shap
FROM ordered JOIN scores USING (row_id)
