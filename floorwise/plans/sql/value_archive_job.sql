-- uses: current_premise_calcs, current_volume_calcs, version_snapshots
WITH once AS (
    SELECT 'premise_values' AS table_name, value_id, calc_id, element_id, param_value,
           count(*) AS copies
    FROM premise_values GROUP BY ALL
    UNION ALL
    SELECT 'volume_values', value_id, calc_id, element_id, param_value, count(*)
    FROM volume_values GROUP BY ALL
)
SELECT table_name, calc_id,
       CASE WHEN table_name = 'premise_values'
                 AND calc_id IN (SELECT calc_id FROM current_premise_calcs)
              OR table_name = 'volume_values'
                 AND calc_id IN (SELECT calc_id FROM current_volume_calcs) THEN 'current'
            WHEN calc_id IN (SELECT calc_id FROM version_snapshots) THEN 'history'
            WHEN calc_id IN (SELECT calc_id FROM calcs
                             JOIN model_versions USING (model_version_id)
                             JOIN bim_models USING (model_id)) THEN 'unused'
            ELSE 'orphan' END AS tier,
       count(*) AS row_count, count(DISTINCT element_id) AS elements,
       count(*) - count(param_value) AS null_values,
       coalesce(sum(length(param_value)), 0)::BIGINT AS text_length,
       sum(copies - 1)::BIGINT AS dropped_copies
FROM once
GROUP BY table_name, calc_id
