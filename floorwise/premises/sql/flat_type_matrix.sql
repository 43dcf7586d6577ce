-- uses: flat_parts
SELECT calc_id, basis, type_name, count(DISTINCT premise_no) AS flats
FROM (
    SELECT calc_id, premise_no, 'expertise' AS basis, flat_type AS type_name FROM flat_parts
    UNION ALL
    SELECT calc_id, premise_no, 'sales', sale_type FROM flat_parts
)
WHERE premise_no IS NOT NULL AND type_name IS NOT NULL
GROUP BY ALL
