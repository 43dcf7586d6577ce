SELECT * FROM (
    SELECT 'dict_entries', count(*), count(DISTINCT entry_id),
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM dict_entries)
    UNION ALL
    SELECT 'object_meta', count(*), count(DISTINCT construction_object_id),
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM object_meta)
    UNION ALL
    SELECT 'object_sections', count(*), count(DISTINCT section_id),
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM object_sections)
    UNION ALL
    SELECT 'section_floors', count(*), count(DISTINCT floor_id),
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM section_floors)
    UNION ALL
    SELECT 'bim_models', count(*), count(DISTINCT model_id),
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM bim_models)
    UNION ALL
    SELECT 'model_versions', count(*), count(DISTINCT model_version_id),
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM model_versions)
    UNION ALL
    SELECT 'calcs', count(*), count(DISTINCT calc_id),
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM calcs)
    UNION ALL
    SELECT 'premise_values', count(*), count(DISTINCT value_id),
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM premise_values)
    UNION ALL
    SELECT 'volume_values', count(*), count(DISTINCT value_id),
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM volume_values)
) AS copies(table_name, row_count, distinct_keys, null_cells)
