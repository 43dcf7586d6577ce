-- uses: current_premise_calcs, read_premise_values
SELECT value_id, construction_object_id, stage, version_index, calc_id, element_id, param_id,
       title, param_value
FROM read_premise_values JOIN current_premise_calcs USING (calc_id)
