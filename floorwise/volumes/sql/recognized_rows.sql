-- uses: read_volume_values, current_volume_calcs, listed_structures
SELECT *, param_family = 'recognition' AND code = 'sk_name'
          AND param_value IN (SELECT sk_name FROM listed_structures) AS is_naming
FROM read_volume_values
WHERE calc_id IN (SELECT calc_id FROM current_volume_calcs)
QUALIFY is_naming OR (param_family IN ('standard', 'calculation', 'location')
                      AND bool_or(is_naming) OVER (PARTITION BY calc_id, element_id))
