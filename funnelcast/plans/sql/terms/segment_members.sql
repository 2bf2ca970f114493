-- uses: attributions
-- The attributions of the `inputs` that have one of the `directions`, once for each of their three segments.
SELECT part, weight, attributions.*
FROM (
    SELECT row_id, weight,
           {'direction': direction, 'model_name': model_name, 'level': level,
            'vertical': if(level = 'overall', 'ALL', vertical),
            'initiative': if(level = 'initiative', ifnull(initiative, '(no initiative)'), 'ALL')} AS part
    FROM inputs JOIN directions USING (row_id), unnest(['overall', 'vertical', 'initiative']) levels(level)
)
JOIN attributions USING (row_id)
