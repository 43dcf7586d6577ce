-- uses: premise_parts
SELECT calc_id, element_id, room_no_to, part_no_to, room_no_from, part_no_from, orientation
FROM premise_parts
WHERE destination = 'Окно' AND (part_no_to LIKE '%Ж%' OR part_no_from LIKE '%Ж%')
