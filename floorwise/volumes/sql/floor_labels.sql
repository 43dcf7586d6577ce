-- uses: read_volume_values
SELECT param_value AS floor_label,
       coalesce(nullif(regexp_extract(param_value, 'Этаж[\s\p{Z}]-?[0-9]+'), ''), 'NaN') AS floor_title,
       count(DISTINCT (calc_id, element_id)) AS elements
FROM read_volume_values
WHERE code = 'floor_label'
GROUP BY ALL
