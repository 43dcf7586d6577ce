-- uses: premise_parts
SELECT calc_id, element_id, replace(name, 'Автостоянка', 'Автостоянка (с учетом мм)') AS room_title,
       'Секция ' || section_int AS location, 'Общественное' AS purpose, part_area AS area
FROM premise_parts
WHERE room_kind = 'МОП'
