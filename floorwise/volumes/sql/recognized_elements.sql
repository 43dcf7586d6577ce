-- uses: recognized_rows
SELECT calc_id, element_id,
       max(param_value) FILTER (code = 'sk_name') AS sk_name,
       max(param_value) FILTER (code = 'material') AS material,
       max(param_value) FILTER (code = 'mark') AS mark,
       max(number) FILTER (code = 'thickness') AS thickness,
       max(number) FILTER (code = 'volume') AS volume,
       max(number) FILTER (code = 'area') AS area,
       max(number) FILTER (code = 'length') AS length,
       max(number) FILTER (code = 'mass') AS mass,
       max(param_value) FILTER (code = 'section') AS section,
       max(param_value) FILTER (code = 'floor_label') AS floor_label
FROM (
    SELECT * FROM recognized_rows
    WHERE code IS NOT NULL AND param_value IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY calc_id, element_id, code ORDER BY family_rank, value_id)
)
GROUP BY calc_id, element_id
