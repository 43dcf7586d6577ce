-- uses: recognized_elements, current_volume_calcs, floor_labels
WITH spellings AS (
    SELECT name, regexp_replace(lower(name), '[\x{A0}\x{2007}\x{202F}]', ' ', 'g') AS plain,
           replace(replace(plain, ' ', ''), 'секция', 'с') AS short_form,
           TRY_CAST(regexp_extract(plain, 'этаж (-?[0-9]+)', 1) AS HUGEINT) AS level
    FROM (
        SELECT unnest([section, floor_label]) AS name FROM recognized_elements
        UNION SELECT title FROM object_sections UNION SELECT title FROM section_floors
    )
), elements AS (
    SELECT calc_id, element_id, construction_object_id, section, floor_label,
           coalesce(floor_title, 'NaN') AS floor_title,
           (SELECT min(section_id) FROM object_sections s
            WHERE s.construction_object_id = c.construction_object_id AND s.title = e.section) AS exact_id
    FROM recognized_elements e
    JOIN current_volume_calcs c USING (calc_id)
    LEFT JOIN floor_labels USING (floor_label)
), sectioned AS (
    SELECT e.* EXCLUDE (floor_title, exact_id), coalesce(exact_id, (
               SELECT min(section_id) FROM object_sections s JOIN spellings t ON t.name = s.title
               WHERE s.construction_object_id = e.construction_object_id
                 AND t.short_form = own.short_form)) AS section_id
    FROM elements e
    LEFT JOIN spellings own ON own.name = e.section
    ANTI JOIN section_floors f ON f.section_id = e.exact_id AND f.title = e.floor_title
), floored AS (
    SELECT e.*, (SELECT min(floor_id) FROM section_floors f JOIN spellings t ON t.name = f.title
                 WHERE f.section_id = e.section_id AND t.level = own.level) AS floor_id
    FROM sectioned e LEFT JOIN spellings own ON own.name = e.floor_label
)
SELECT *, if(section_id IS NULL, 'no_section', if(floor_id IS NULL, 'no_floor', 'placed')) AS outcome
FROM floored
