-- uses: placed_elements, listed_structures, structure_sheet_check, first_by_title, object_releases
WITH members AS (
    SELECT e.*, s.row_no, s.group_titles, s.sum_titles
    FROM placed_elements e JOIN listed_structures s USING (sk_name)
    WHERE s.row_no IN (SELECT row_no FROM structure_sheet_check WHERE status = 'ok')
), grouped AS (
    SELECT row_no, calc_id, element_id,
           list(coalesce(CASE title WHEN 'Этаж' THEN floor_title
                                    WHEN 'Морфотип секции' THEN morphotype
                                    WHEN 'Тип этажа' THEN floor_type
                                    WHEN 'Количество' THEN '1'
                                    ELSE param_value END, 'Не заполнено') ORDER BY place) AS group_list
    FROM (
        SELECT *, unnest(group_titles) AS title, generate_subscripts(group_titles, 1) AS place
        FROM members
    )
    LEFT JOIN first_by_title USING (calc_id, element_id, title)
    GROUP BY row_no, calc_id, element_id
)
SELECT row_no, sk_name, object_name, stage,
       array_to_string([replace(replace(one, '\', '\\'), '|', '\|') FOR one IN group_list], '|')
           AS group_values,
       title AS measure,
       sum(CASE WHEN title = 'Количество' THEN 1
                WHEN title IN ('Этаж', 'Морфотип секции', 'Тип этажа') THEN 0
                ELSE coalesce(number, 0) END) AS total,
       release_name
FROM (SELECT *, unnest(list_distinct(sum_titles)) AS title FROM members)
JOIN grouped USING (row_no, calc_id, element_id)
LEFT JOIN first_by_title USING (calc_id, element_id, title)
LEFT JOIN object_releases USING (object_name)
GROUP BY row_no, sk_name, object_name, stage, group_list, title, release_name
