-- uses: flat_parts
SELECT calc_id, element_id, premise_no, has_roof_terrace, has_ground_terrace, has_balcony,
       has_cold_loggia, has_warm_loggia, summer_area
FROM flat_parts
WHERE summer_area > 0
