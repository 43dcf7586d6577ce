-- uses: listed_objects
SELECT m.model_id, m.construction_object_id, min(s.object_name) AS object_name, s.stage,
       m.model_name, m.model_type
FROM bim_models m
JOIN dict_entries d ON d.entry_id = m.stage_id
JOIN listed_objects s ON s.construction_object_id = m.construction_object_id AND s.stage = d.title
WHERE (m.model_type = 'premise' AND NOT coalesce(m.is_archived, false))
   OR (m.model_type = 'volumes' AND m.is_archived IS NULL)
GROUP BY ALL
