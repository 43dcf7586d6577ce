SELECT calc_id, elements_count AS declared_elements, stored_elements,
       elements_count - stored_elements AS missing_elements,
       CASE WHEN missing_elements IS NULL THEN 'unknown'
            WHEN missing_elements > 0 THEN 'short'
            WHEN missing_elements < 0 THEN 'surplus'
            ELSE 'complete' END AS status
FROM (
    SELECT calc_id, count(*) AS stored_elements
    FROM (SELECT calc_id, element_id FROM premise_values
          UNION SELECT calc_id, element_id FROM volume_values)
    GROUP BY ALL
)
LEFT JOIN calcs USING (calc_id)
LEFT JOIN model_versions USING (model_version_id)
