-- uses: current_premise_calcs, parts_for_sale
WITH lots AS (
    SELECT {construction_object_id: construction_object_id, stage: stage,
            sale_group: sale_group, premise_no: premise_no} AS lot,
           calc_id, sale_group, min(section_int) AS section,
           CASE WHEN regexp_full_match(split_part(premise_no, '.', 2), ' *[+-]?\d+([eE]\+?\d+)? *')
                THEN TRY_CAST(split_part(premise_no, '.', 2) AS INT) END AS floor_no,
           if(sale_group = 'Паркинг', min("position"), min(flat_index)) AS number,
           list(floor) AS floors, count(*) FILTER (part_no LIKE '%.1') AS first_parts,
           map_entries(MAP {
               'section_no': count(DISTINCT section_no), 'room_no': count(DISTINCT room_no),
               'flat_type': count(DISTINCT flat_type), 'sale_type': count(DISTINCT sale_type),
               'rooms': count(DISTINCT rooms), 'sale_rooms': count(DISTINCT sale_rooms),
               'full_area': count(DISTINCT full_area), 'living_area': count(DISTINCT living_area),
               'non_summer_area': count(DISTINCT non_summer_area),
               'common_area': count(DISTINCT common_area)}) AS variety
    FROM parts_for_sale JOIN current_premise_calcs USING (calc_id)
    WHERE premise_no IS NOT NULL
    GROUP BY construction_object_id, stage, calc_id, sale_group, premise_no
), findings AS (
    SELECT lot, 'parts_disagree' AS rule, one.key AS field, one.value AS found
    FROM (SELECT lot, unnest(variety) AS one FROM lots) WHERE one.value > 1
    UNION ALL
    SELECT lot, 'first_part', 'part_no', first_parts FROM lots
    WHERE sale_group = 'Жилье' AND first_parts <> 1
    UNION ALL
    SELECT lot, 'no_place', 'section_int', NULL FROM lots WHERE section IS NULL
    UNION ALL
    SELECT lot, 'no_place', 'floor_no', NULL FROM lots WHERE floor_no IS NULL
    UNION ALL
    SELECT lot, 'no_place', if(sale_group = 'Паркинг', 'position', 'flat_index'), NULL FROM lots
    WHERE number IS NULL
    UNION ALL
    SELECT lot, 'wrong_floor', 'floor_no', floor_no FROM lots
    WHERE floor_no IS NOT NULL AND list_contains(floors, floor_no) IS NOT TRUE
    UNION ALL
    SELECT lot, 'shared_place', 'premise_no',
           count(*) OVER (PARTITION BY calc_id, sale_group, section, floor_no, number) AS claims
    FROM lots WHERE section IS NOT NULL AND floor_no IS NOT NULL AND number IS NOT NULL
    QUALIFY claims > 1
)
SELECT lot.*, rule, field, found FROM findings
