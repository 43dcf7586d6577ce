WITH spellings AS (
    SELECT code, param_value, count(*) AS row_count
    FROM (SELECT * FROM premise_values UNION ALL BY NAME SELECT * FROM volume_values) v
    JOIN dict_entries d ON d.entry_id = v.param_id
    WHERE param_value IS NOT NULL
      AND code IN ('destination', 'room_kind', 'category', 'name', 'section_no', 'flat_type',
                   'sale_type', 'sk_name', 'material', 'section')
    GROUP BY ALL
)
SELECT *, first(param_value) OVER alike AS usual_value, first(row_count) OVER alike AS usual_count
FROM spellings
WINDOW alike AS (
    PARTITION BY code, translate(
        lower(trim(regexp_replace(param_value, '[\s\p{Z}]+', ' ', 'g'))),
        'abcehkmoptxy', 'авсенкмортху')
    ORDER BY row_count DESC, param_value)
QUALIFY param_value <> usual_value
