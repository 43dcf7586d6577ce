-- uses: premise_parts, parts_for_sale
WITH terms AS (
    SELECT calc_id, sale_group AS term, section_no ILIKE '%паркинг%' AS inside, part_area
    FROM parts_for_sale
    UNION ALL
    SELECT calc_id, if(room_kind IN ('МОП', 'Технические помещения'), 'service', 'other'),
           section_no ILIKE '%паркинг%', part_area
    FROM premise_parts
)
SELECT calc_id,
       coalesce(sum(part_area) FILTER (
           term IN ('Жилье', 'Ритейл') OR (term = 'Кладовки' AND NOT inside)), 0) AS sfa_house,
       coalesce(sum(part_area) FILTER (
           term IN ('Жилье', 'Ритейл') OR (term IN ('Кладовки', 'service') AND NOT inside)
       ), 0) AS gfa_house,
       coalesce(sum(part_area) FILTER (
           term = 'Паркинг' OR (term = 'Кладовки' AND inside)), 0) AS sfa_parking,
       coalesce(sum(part_area) FILTER (term = 'service' AND inside), 0) AS gfa_parking
FROM terms
GROUP BY calc_id
