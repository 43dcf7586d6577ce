-- uses: recognized_elements, current_volume_calcs, floor_labels
WITH sections AS (
    SELECT * FROM object_sections
    QUALIFY section_id = min(section_id) OVER (PARTITION BY construction_object_id, title)
), floors AS (
    SELECT * FROM section_floors QUALIFY floor_id = min(floor_id) OVER (PARTITION BY section_id, title)
)
SELECT e.calc_id, e.element_id, c.construction_object_id, c.object_name, c.stage, c.model_name,
       c.version_index, e.sk_name, e.material, e.mark, e.thickness, e.volume, e.area, e.length,
       e.mass, e.section, coalesce(l.floor_title, 'NaN') AS floor_title, st.title AS morphotype,
       ft.title AS floor_type, st.is_parking AS section_is_parking,
       ft.is_parking AS floor_is_parking
FROM recognized_elements e
JOIN current_volume_calcs c ON c.calc_id = e.calc_id
LEFT JOIN floor_labels l ON l.floor_label = e.floor_label
LEFT JOIN sections s ON s.construction_object_id = c.construction_object_id AND s.title = e.section
LEFT JOIN floors f ON f.section_id = s.section_id AND f.title = coalesce(l.floor_title, 'NaN')
LEFT JOIN dict_entries st ON st.entry_id = s.section_type_id
LEFT JOIN dict_entries ft ON ft.entry_id = f.floor_type_id
