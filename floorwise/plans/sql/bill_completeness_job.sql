-- uses: volume_elements, placed_elements, structure_sheet_check, current_volume_calcs, listed_objects
WITH billed AS (
    SELECT calc_id, element_id FROM placed_elements
    WHERE sk_name IN (SELECT sk_name FROM structure_sheet_check WHERE status = 'ok')
), outcomes AS (
    SELECT e.*, m.construction_object_id, d.title AS stage,
           CASE WHEN b.calc_id IS NOT NULL THEN 'billed'
                WHEN m.model_type IS NULL OR m.model_type <> 'volumes' THEN 'no_model'
                WHEN m.is_archived IS NOT NULL THEN 'archived'
                WHEN NOT EXISTS (
                    SELECT 1 FROM listed_objects o
                    WHERE o.construction_object_id = m.construction_object_id AND o.stage = d.title
                ) THEN 'not_listed'
                WHEN now.construction_object_id <> m.construction_object_id
                  OR now.stage <> d.title THEN 'name_taken'
                WHEN now.calc_id IS NULL
                  OR now.calc_id NOT IN (SELECT calc_id FROM volume_elements) THEN 'no_current_values'
                WHEN now.calc_id <> e.calc_id THEN 'superseded'
                WHEN e.sk_name IS NULL THEN 'unrecognised'
                ELSE 'type_not_billed' END AS outcome
    FROM volume_elements e
    LEFT JOIN billed b ON b.calc_id = e.calc_id AND b.element_id = e.element_id
    LEFT JOIN calcs c ON c.calc_id = e.calc_id
    LEFT JOIN model_versions v ON v.model_version_id = c.model_version_id
    LEFT JOIN bim_models m ON m.model_id = v.model_id
    LEFT JOIN dict_entries d ON d.entry_id = m.stage_id
    LEFT JOIN current_volume_calcs now ON now.model_name = m.model_name
)
SELECT construction_object_id, stage, sk_name, outcome, count(*) AS elements,
       coalesce(sum(volume), 0) AS volume, coalesce(sum(area), 0) AS area,
       coalesce(sum(length), 0) AS length, coalesce(sum(mass), 0) AS mass
FROM outcomes
GROUP BY construction_object_id, stage, sk_name, outcome
