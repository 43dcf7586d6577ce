SELECT m.construction_object_id, d.title AS stage, m.model_id, v.model_version_id, v.version_index
FROM bim_models m
JOIN dict_entries d ON d.entry_id = m.stage_id
JOIN model_versions v ON v.model_id = m.model_id
WHERE m.model_type = 'premise' AND NOT coalesce(m.is_archived, false)
