-- uses: recognized_rows
SELECT value_id, calc_id, element_id, param_family, title, param_value FROM recognized_rows
