-- uses: read_premise_values
SELECT calc_id, element_id,
       max(param_value) FILTER (code = 'name') AS name,
       max(param_value) FILTER (code = 'destination') AS destination,
       max(param_value) FILTER (code = 'room_kind') AS room_kind,
       max(param_value) FILTER (code = 'category') AS category,
       max(param_value) FILTER (code = 'premise_no') AS premise_no,
       max(param_value) FILTER (code = 'part_no') AS part_no,
       max(param_value) FILTER (code = 'room_no') AS room_no,
       max(param_value) FILTER (code = 'section_no') AS section_no,
       max(param_value) FILTER (code = 'flat_type') AS flat_type,
       max(param_value) FILTER (code = 'sale_type') AS sale_type,
       max(param_value) FILTER (code = 'room_no_from') AS room_no_from,
       max(param_value) FILTER (code = 'room_no_to') AS room_no_to,
       max(param_value) FILTER (code = 'part_no_from') AS part_no_from,
       max(param_value) FILTER (code = 'part_no_to') AS part_no_to,
       max(param_value) FILTER (code = 'orientation') AS orientation,
       max(param_value) FILTER (code = 'remark') AS remark,
       max(whole) FILTER (code = 'section_int') AS section_int,
       max(whole) FILTER (code = 'floor') AS floor,
       max(whole) FILTER (code = 'flat_index') AS flat_index,
       max(whole) FILTER (code = 'position') AS position,
       max(whole) FILTER (code = 'rooms') AS rooms,
       max(whole) FILTER (code = 'sale_rooms') AS sale_rooms,
       max(number) FILTER (code = 'part_area') AS part_area,
       max(number) FILTER (code = 'full_area') AS full_area,
       max(number) FILTER (code = 'non_summer_area') AS non_summer_area,
       max(number) FILTER (code = 'summer_area') AS summer_area,
       max(number) FILTER (code = 'living_area') AS living_area,
       max(number) FILTER (code = 'common_area') AS common_area,
       max(number) FILTER (code = 'balcony_area') AS balcony_area,
       max(number) FILTER (code = 'warm_loggia_area') AS warm_loggia_area,
       max(number) FILTER (code = 'cold_loggia_area') AS cold_loggia_area,
       max(number) FILTER (code = 'terrace_area') AS terrace_area,
       max(whole) FILTER (code = 'has_roof_terrace') AS has_roof_terrace,
       max(whole) FILTER (code = 'has_ground_terrace') AS has_ground_terrace,
       max(whole) FILTER (code = 'has_balcony') AS has_balcony,
       max(whole) FILTER (code = 'has_cold_loggia') AS has_cold_loggia,
       max(whole) FILTER (code = 'has_warm_loggia') AS has_warm_loggia,
       max(whole) FILTER (code = 'has_duplex') AS has_duplex,
       max(whole) FILTER (code = 'has_mezzanine') AS has_mezzanine,
       max(whole) FILTER (code = 'has_basement') AS has_basement,
       max(whole) FILTER (code = 'has_second_light') AS has_second_light,
       max(whole) FILTER (code = 'has_own_entrance') AS has_own_entrance,
       max(whole) FILTER (code = 'has_penthouse') AS has_penthouse,
       max(whole) FILTER (code = 'has_free_plan') AS has_free_plan,
       max(whole) FILTER (code = 'has_summer_kitchen') AS has_summer_kitchen,
       max(whole) FILTER (code = 'has_three_sides') AS has_three_sides
FROM (
    SELECT * FROM read_premise_values
    QUALIFY 1 = row_number() OVER (
        PARTITION BY calc_id, element_id, code ORDER BY param_value IS NULL, value_id)
)
GROUP BY calc_id, element_id
