-- uses: premise_versions, premise_parts
SELECT construction_object_id, calc_id, element_id, room_no, name, floor, part_no, flat_index
FROM (
    SELECT construction_object_id, calc_id
    FROM premise_versions JOIN calcs USING (model_version_id)
    WHERE stage = 'Стадия П' AND version_index = 3 AND calc_type = 'premise'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY construction_object_id ORDER BY created_at NULLS LAST, calc_id)
)
JOIN premise_parts USING (calc_id)
WHERE regexp_matches(room_no, 'Ж3.3.2')
