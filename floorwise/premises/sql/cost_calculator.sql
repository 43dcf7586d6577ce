-- uses: premise_parts, parts_for_sale, flat_parts
WITH members AS (
    SELECT calc_id, part_area, unnest([1, CASE sale_group
        WHEN 'Жилье' THEN 2 WHEN 'Ритейл' THEN 3 WHEN 'Кладовки' THEN 4 ELSE 14 END,
        if(sale_group = 'Паркинг', 16, NULL)]) AS line_no
    FROM parts_for_sale
    UNION ALL
    SELECT calc_id, part_area, unnest([
        if(name = 'Терраса', 5, NULL), if(name = 'Терраса на земле', 6, NULL),
        if(name LIKE '%Балкон%', 7, NULL), if(name LIKE '%Лоджия%', 8, NULL)])
    FROM flat_parts
    UNION ALL
    SELECT calc_id, part_area, unnest([
        if(room_kind = 'МОП', 9, NULL), if(room_kind = 'Технические помещения', 10, NULL),
        if(floor = 3 AND category IS NOT NULL, 11, NULL),
        if(floor = 3 AND category IS NOT NULL AND room_kind IS DISTINCT FROM 'МОП', 12, NULL),
        if(category = 'Паркинг' AND name LIKE '%Автостоянк%', 13, NULL)])
    FROM premise_parts
), lines AS (
    SELECT calc_id, spaces, unnest(range(1, 17))::INT AS line_no,
           unnest(['Saleable area', 'Flats', 'Retail units', 'Storage rooms', 'Roof terraces',
                   'Ground terraces', 'Balconies', 'Loggias', 'Common rooms', 'Technical rooms',
                   'Typical floor', 'Typical floor, saleable', 'Car park', 'Car park, saleable',
                   'Number of parking spaces', 'Area per parking space']) AS label
    FROM (
        SELECT calc_id, count(DISTINCT premise_no) FILTER (room_kind = 'Машино-место') AS spaces
        FROM premise_parts GROUP BY calc_id
    )
), sums AS (
    SELECT calc_id, line_no, label, spaces, coalesce(sum(part_area), 0) AS area,
           (coalesce(sum(part_area::DECIMAL(28, 9)), 0) * 100)::DOUBLE AS hundredths
    FROM lines LEFT JOIN members USING (calc_id, line_no)
    GROUP BY ALL
)
SELECT calc_id, line_no, label,
       CASE WHEN line_no IN (9, 10) THEN round_even(hundredths, 0) / 100
            WHEN line_no = 15 THEN spaces
            WHEN line_no = 16 THEN if(spaces = 0, 0, round_even(hundredths / spaces, 0) / 100)
            ELSE area END AS amount
FROM sums
