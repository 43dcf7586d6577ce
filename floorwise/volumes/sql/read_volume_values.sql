SELECT v.*, d.code, d.title,
       coalesce(list_position(['recognition', 'standard', 'calculation', 'location'], param_family), 5)
           AS family_rank,
       CASE WHEN regexp_full_match(param_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(param_value AS DOUBLE))
            THEN TRY_CAST(param_value AS DOUBLE) END AS number
FROM (SELECT DISTINCT * FROM volume_values) v
LEFT JOIN dict_entries d ON d.entry_id = v.param_id
