-- uses: current_premise_calcs, version_snapshots
SELECT o.*, c.calc_id,
       CASE WHEN latest_version IS NULL THEN 'no_versions'
            WHEN c.calc_id IS NULL THEN 'not_calculated'
            WHEN c.calc_id IN (SELECT calc_id FROM premise_values) THEN 'ok'
            ELSE 'no_values' END AS status
FROM (
    SELECT m.construction_object_id, d.title AS stage, max(v.version_index) AS latest_version,
           max(s.version_index) AS last_stored_version
    FROM bim_models m
    JOIN dict_entries d ON d.entry_id = m.stage_id
    LEFT JOIN model_versions v ON v.model_id = m.model_id
    LEFT JOIN version_snapshots s ON s.model_version_id = v.model_version_id
    WHERE m.model_type = 'premise' AND NOT coalesce(m.is_archived, false)
    GROUP BY ALL
) o
LEFT JOIN current_premise_calcs c USING (construction_object_id, stage)
