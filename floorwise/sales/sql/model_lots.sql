-- uses: current_premise_calcs, parts_for_sale
SELECT construction_object_id, room_no AS model_no,
       CASE destination WHEN 'Жилье' THEN 'Квартира' WHEN 'Кладовки' THEN 'Кладовая'
                        WHEN 'Паркинг' THEN 'Паркинг' WHEN 'Ритейл' THEN 'Офис'
                        ELSE room_kind END AS lot_kind,
       section_int,
       CASE WHEN regexp_full_match(split_part(premise_no, '.', 2), ' *[+-]?\d+([eE]\+?\d+)? *')
            THEN TRY_CAST(split_part(premise_no, '.', 2) AS INT) END AS floor_no,
       CASE WHEN room_kind = 'Машино-место' THEN "position" ELSE flat_index END AS flat_index,
       rooms,
       CASE WHEN room_kind = 'Машино-место' THEN part_area ELSE full_area END AS total_area,
       non_summer_area AS area_no_balcony, balcony_area,
       warm_loggia_area + cold_loggia_area AS loggia_area, terrace_area, sale_type, flat_type
FROM parts_for_sale JOIN current_premise_calcs USING (calc_id)
WHERE stage = 'Стадия П' AND room_no IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY construction_object_id, room_no ORDER BY full_area DESC NULLS LAST, element_id)
