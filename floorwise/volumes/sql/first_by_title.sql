-- uses: recognized_rows
SELECT calc_id, element_id, title, param_value, number
FROM recognized_rows
WHERE param_value IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY calc_id, element_id, title ORDER BY family_rank, value_id)
