SELECT v.*, d.code, d.title,
       CASE WHEN regexp_full_match(param_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(param_value AS DOUBLE))
            THEN TRY_CAST(param_value AS DOUBLE) END AS number,
       CASE WHEN number = trunc(number) THEN TRY_CAST(number AS INT) END AS whole
FROM premise_values v
LEFT JOIN dict_entries d ON d.entry_id = v.param_id
