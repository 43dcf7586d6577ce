SELECT m.construction_object_id, d.title AS stage, m.model_id, m.model_name, m.model_type,
       m.is_archived, v.model_version_id, v.version_index, c.calc_id, c.calc_type,
       c.created_at AS calc_created_at
FROM bim_models m
LEFT JOIN dict_entries d ON d.entry_id = m.stage_id
LEFT JOIN model_versions v ON v.model_id = m.model_id
LEFT JOIN calcs c ON c.model_version_id = v.model_version_id
