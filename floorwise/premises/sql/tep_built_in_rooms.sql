-- uses: sections_in_use, premise_parts, parts_for_sale
WITH members AS (
    SELECT calc_id, section_no, premise_no AS unit, part_area, unnest([
        if(sale_group = 'Ритейл', 27, NULL),
        if(sale_group = 'Ритейл' AND room_kind = 'Управляющая компания', 28, NULL),
        if(sale_group = 'Кладовки', 29, NULL),
        if(sale_group = 'Кладовки', if(section_no ILIKE '%паркинг%', 31, 30), NULL)]) AS count_no
    FROM parts_for_sale WHERE premise_no IS NOT NULL
    UNION ALL
    SELECT calc_id, section_no, element_id, part_area,
           CASE WHEN room_kind = 'МОП' AND name ILIKE '%велосипедная%' THEN 32
                WHEN room_kind = 'Машино-место' THEN 33 END
    FROM premise_parts
), amounts AS (
    SELECT calc_id, section_no, count_no AS measure_no, count(DISTINCT unit)::DOUBLE AS amount
    FROM members GROUP BY ALL
    UNION ALL
    SELECT calc_id, section_no, count_no + 7, coalesce(sum(part_area), 0) FROM members GROUP BY ALL
)
SELECT *
FROM (SELECT *, unnest(range(27, 41))::INT AS measure_no FROM sections_in_use)
LEFT JOIN amounts USING (calc_id, section_no, measure_no)
