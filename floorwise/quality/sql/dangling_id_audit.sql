SELECT * FROM (
    SELECT 'bim_models.stage_id', count(*), count(*) - count(id),
           count(id) FILTER (entry_id IS NULL), count(DISTINCT id) FILTER (entry_id IS NULL)
    FROM (SELECT stage_id AS id FROM bim_models) LEFT JOIN dict_entries ON entry_id = id
    UNION ALL
    SELECT 'premise_values.param_id', count(*), count(*) - count(id),
           count(id) FILTER (entry_id IS NULL), count(DISTINCT id) FILTER (entry_id IS NULL)
    FROM (SELECT param_id AS id FROM premise_values) LEFT JOIN dict_entries ON entry_id = id
    UNION ALL
    SELECT 'volume_values.param_id', count(*), count(*) - count(id),
           count(id) FILTER (entry_id IS NULL), count(DISTINCT id) FILTER (entry_id IS NULL)
    FROM (SELECT param_id AS id FROM volume_values) LEFT JOIN dict_entries ON entry_id = id
    UNION ALL
    SELECT 'object_sections.section_type_id', count(*), count(*) - count(id),
           count(id) FILTER (entry_id IS NULL), count(DISTINCT id) FILTER (entry_id IS NULL)
    FROM (SELECT section_type_id AS id FROM object_sections) LEFT JOIN dict_entries ON entry_id = id
    UNION ALL
    SELECT 'section_floors.floor_type_id', count(*), count(*) - count(id),
           count(id) FILTER (entry_id IS NULL), count(DISTINCT id) FILTER (entry_id IS NULL)
    FROM (SELECT floor_type_id AS id FROM section_floors) LEFT JOIN dict_entries ON entry_id = id
    UNION ALL
    SELECT 'object_meta.release_id', count(*), count(*) - count(id),
           count(id) FILTER (entry_id IS NULL), count(DISTINCT id) FILTER (entry_id IS NULL)
    FROM (SELECT release_id AS id FROM object_meta) LEFT JOIN dict_entries ON entry_id = id
    UNION ALL
    SELECT 'premise_values.calc_id', count(*), count(*) - count(id),
           count(id) FILTER (calc_id IS NULL), count(DISTINCT id) FILTER (calc_id IS NULL)
    FROM (SELECT calc_id AS id FROM premise_values) LEFT JOIN calcs ON calc_id = id
    UNION ALL
    SELECT 'volume_values.calc_id', count(*), count(*) - count(id),
           count(id) FILTER (calc_id IS NULL), count(DISTINCT id) FILTER (calc_id IS NULL)
    FROM (SELECT calc_id AS id FROM volume_values) LEFT JOIN calcs ON calc_id = id
    UNION ALL
    SELECT 'calcs.model_version_id', count(*), count(*) - count(id),
           count(id) FILTER (model_version_id IS NULL), count(DISTINCT id) FILTER (model_version_id IS NULL)
    FROM (SELECT model_version_id AS id FROM calcs) LEFT JOIN model_versions ON model_version_id = id
    UNION ALL
    SELECT 'model_versions.model_id', count(*), count(*) - count(id),
           count(id) FILTER (model_id IS NULL), count(DISTINCT id) FILTER (model_id IS NULL)
    FROM (SELECT model_id AS id FROM model_versions) LEFT JOIN bim_models ON model_id = id
    UNION ALL
    SELECT 'section_floors.section_id', count(*), count(*) - count(id),
           count(id) FILTER (section_id IS NULL), count(DISTINCT id) FILTER (section_id IS NULL)
    FROM (SELECT section_id AS id FROM section_floors) LEFT JOIN object_sections ON section_id = id
) AS links(link, row_count, null_rows, dangling_rows, dangling_ids)
