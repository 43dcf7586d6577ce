-- uses: parts_for_sale
SELECT calc_id, element_id, premise_no, section_no, room_kind
FROM parts_for_sale
WHERE sale_group = 'Кладовки' AND section_int = 4
