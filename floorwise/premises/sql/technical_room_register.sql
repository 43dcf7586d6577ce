-- uses: premise_parts, technical_equipment
SELECT calc_id, element_id, section_int,
       CASE WHEN e.equipment LIKE '%электро%' THEN 'Подземная часть, '
            WHEN e.equipment = '' THEN 'Подземная и надземная части, '
            ELSE '' END || 'Секция ' || section_int AS location,
       CASE WHEN e.equipment = 'Лифт' AND floor < 15 THEN 'Лифт, 2 шт.'
            WHEN e.equipment = 'Лифт' AND floor >= 15 THEN 'Лифт, 4 шт.'
            ELSE e.equipment END AS equipment,
       name AS purpose
FROM (
    SELECT * FROM technical_equipment
    UNION ALL
    SELECT calc_id, NULL, 'Вертикальный транспорт', section_int, max(floor), 'Лифт'
    FROM premise_parts
    WHERE destination = 'МОП' AND (sale_type IS NULL OR sale_type <> 'МОП')
      AND name ILIKE '%лестничная%' AND section_int IS NOT NULL
    GROUP BY calc_id, section_int
) e
