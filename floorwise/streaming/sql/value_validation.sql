-- uses: read_premise_values
SELECT calc_id, verdict, count(*) AS row_count
FROM (
    SELECT calc_id,
           CASE WHEN calc_id NOT IN (SELECT calc_id FROM calcs) THEN 'unknown_calc'
                WHEN code IS NULL THEN 'unknown_parameter'
                WHEN param_value IS NULL OR param_value = '' THEN 'no_value'
                WHEN code SIMILAR TO '.+_area' AND number IS NULL THEN 'not_a_number'
                WHEN code SIMILAR TO 'section_int|floor|flat_index|position|.*rooms|has_.+'
                     AND whole IS NULL THEN 'not_a_number'
                ELSE 'ok' END AS verdict
    FROM read_premise_values
)
GROUP BY ALL
