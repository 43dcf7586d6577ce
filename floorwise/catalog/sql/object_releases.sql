SELECT s.object_name, min(d.title) AS release_name
FROM object_sheet s
LEFT JOIN object_meta m ON m.construction_object_id = s.construction_object_id
LEFT JOIN dict_entries d ON d.entry_id = m.release_id
WHERE s.object_name IS NOT NULL AND s.construction_object_id IS NOT NULL
GROUP BY ALL
