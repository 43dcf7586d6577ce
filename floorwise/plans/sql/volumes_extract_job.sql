-- uses: placed_elements
SELECT * REPLACE (
    coalesce(material, 'Не заполнено') AS material, coalesce(mark, 'Не заполнено') AS mark,
    coalesce(thickness, 0) AS thickness, coalesce(volume, 0) AS volume, coalesce(area, 0) AS area,
    coalesce(length, 0) AS length, coalesce(mass, 0) AS mass,
    coalesce(section, 'Не заполнено') AS section, coalesce(morphotype, 'Не заполнено') AS morphotype,
    coalesce(floor_type, 'Не заполнено') AS floor_type)
FROM placed_elements
