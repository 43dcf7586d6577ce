-- uses: read_premise_values
SELECT calc_id, element_id, title, count(*) AS row_count,
       count(DISTINCT param_value) AS distinct_values,
       count(DISTINCT param_value) > 1 AS is_conflict,
       arg_min(param_value, value_id) FILTER (param_value IS NOT NULL) AS kept_value
FROM read_premise_values
WHERE title IS NOT NULL
GROUP BY calc_id, element_id, title
HAVING count(*) >= 2
