SELECT calc_id, element_id,
       max(param_value) FILTER (code = 'destination') AS destination,
       max(param_value) FILTER (code = 'sale_type') AS sale_type,
       max(param_value) FILTER (code = 'premise_no') AS premise_no,
       max(TRY_CAST(number AS INT)) FILTER (code = 'floor' AND number = trunc(number)) AS floor,
       max(number) FILTER (code = 'part_area') AS part_area
FROM (
    SELECT v.*, d.code,
           CASE WHEN regexp_full_match(param_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(param_value AS DOUBLE))
                THEN TRY_CAST(param_value AS DOUBLE) END AS number
    FROM retail_values v
    JOIN dict_entries d ON d.entry_id = v.param_id
    WHERE param_value IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY calc_id, element_id, code ORDER BY value_id)
)
GROUP BY calc_id, element_id
