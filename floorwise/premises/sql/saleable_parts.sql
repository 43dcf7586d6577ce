-- uses: parts_for_sale
SELECT calc_id, element_id, sale_group, premise_no, name, section_int, floor, flat_index, part_area
FROM parts_for_sale
