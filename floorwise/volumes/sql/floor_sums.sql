-- uses: volumes_extract_job, listed_structures, first_by_title
SELECT e.sk_name, construction_object_id, section, floor_title, morphotype, floor_type, measure,
       sum(if(measure = 'Количество', 1, coalesce(v.number, 0))) AS total
FROM volumes_extract_job e
JOIN (
    SELECT sk_name, arg_min(sum_titles[1], row_no) AS measure FROM listed_structures GROUP BY sk_name
) m ON m.sk_name = e.sk_name
LEFT JOIN first_by_title v
    ON v.calc_id = e.calc_id AND v.element_id = e.element_id AND v.title = m.measure
GROUP BY ALL
