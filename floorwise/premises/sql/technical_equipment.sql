-- uses: premise_parts
SELECT calc_id, element_id, name, section_int, floor,
       CASE WHEN name LIKE '%Вент%' THEN 'Сети вентиляции'
            WHEN name LIKE '%ИТП%' THEN 'Сети теплоснабжения'
            WHEN name LIKE '%усор%' THEN 'Промежуточный пункт для вывоза мусора'
            WHEN name LIKE '%асос%' THEN 'Система холодного хозяйственно-питьевого водоснабжения'
            WHEN name LIKE '%Помещение СС%' THEN 'Сети связи'
            WHEN name LIKE '%Помещение ТП%' THEN 'Сети теплоснабжения'
            WHEN name LIKE '%Помещение трансформаторов%' OR name LIKE '%Электрощитовая%'
                THEN 'Сети электроснабжения'
            WHEN name LIKE '%Вертикальный транспорт%' THEN 'Лифт'
            ELSE '' END AS equipment
FROM premise_parts
WHERE destination = 'Техническое'
