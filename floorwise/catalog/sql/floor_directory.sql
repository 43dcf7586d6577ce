-- uses: listed_objects
SELECT s.construction_object_id, s.section_id, s.title AS section, st.title AS morphotype,
       st.is_parking AS section_is_parking, f.floor_id, f.title AS floor_title,
       ft.title AS floor_type, ft.is_parking AS floor_is_parking
FROM object_sections s
LEFT JOIN section_floors f ON f.section_id = s.section_id
LEFT JOIN dict_entries st ON st.entry_id = s.section_type_id
LEFT JOIN dict_entries ft ON ft.entry_id = f.floor_type_id
WHERE s.construction_object_id IN (SELECT construction_object_id FROM listed_objects)
