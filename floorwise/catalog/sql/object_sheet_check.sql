WITH models AS (
    SELECT m.*, d.title AS stage FROM bim_models m JOIN dict_entries d ON d.entry_id = m.stage_id
)
SELECT s.*,
       CASE WHEN s.construction_object_id IS NULL OR s.object_name IS NULL OR s.stage IS NULL
                THEN 'incomplete'
            WHEN s.stage NOT IN (SELECT title FROM dict_entries WHERE kind = 'stage')
                THEN 'unknown_stage'
            WHEN NOT EXISTS (
                SELECT 1 FROM models m
                WHERE m.construction_object_id = s.construction_object_id AND m.stage = s.stage)
                THEN 'no_models'
            WHEN NOT EXISTS (
                SELECT 1 FROM models m
                WHERE m.construction_object_id = s.construction_object_id AND m.stage = s.stage
                  AND m.model_type = 'volumes' AND m.is_archived IS NULL)
                THEN 'no_active_volume_model'
            ELSE 'ok' END AS status
FROM (
    SELECT construction_object_id, object_name, stage, count(*) AS copies
    FROM object_sheet GROUP BY ALL
) s
