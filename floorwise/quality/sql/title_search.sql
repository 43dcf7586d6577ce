SELECT entry_id, kind, title, count(DISTINCT calc_id) AS calc_count,
       count(DISTINCT (calc_id, element_id)) FILTER (param_value IS NOT NULL) AS filled_elements
FROM (SELECT * FROM premise_values UNION ALL BY NAME SELECT * FROM volume_values) v
JOIN dict_entries d ON d.entry_id = v.param_id
WHERE title ILIKE '%Своб%'
GROUP BY ALL
