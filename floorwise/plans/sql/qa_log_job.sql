-- uses: placed_elements, recognized_elements
SELECT 'models' AS check_name, model_name, version_index, NULL::VARCHAR AS section,
       NULL::VARCHAR AS morphotype, NULL::VARCHAR AS floor_title, count(*) AS elements
FROM placed_elements GROUP BY model_name, version_index
UNION ALL BY NAME
SELECT 'sections' AS check_name, model_name, section, morphotype, count(*) AS elements
FROM placed_elements WHERE section IS NOT NULL AND morphotype IS NOT NULL GROUP BY ALL
UNION ALL BY NAME
SELECT 'no_section' AS check_name, count(*) AS elements FROM placed_elements WHERE section IS NULL
UNION ALL BY NAME
SELECT 'no_floor' AS check_name, count(*) AS elements
FROM recognized_elements WHERE floor_label IS NULL
UNION ALL BY NAME
SELECT 'unresolved_sections' AS check_name, model_name, section, floor_title, count(*) AS elements
FROM placed_elements WHERE section IS NOT NULL AND morphotype IS NULL GROUP BY ALL
UNION ALL BY NAME
SELECT 'unresolved_floors' AS check_name, model_name, section, floor_title, count(*) AS elements
FROM placed_elements WHERE section IS NOT NULL AND floor_type IS NULL GROUP BY ALL
