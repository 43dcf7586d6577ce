-- uses: premise_versions
SELECT v.*, c.calc_id
FROM (
    SELECT * FROM premise_versions
    QUALIFY version_index = max(version_index) OVER (PARTITION BY construction_object_id, stage)
) v
JOIN calcs c ON c.model_version_id = v.model_version_id AND c.calc_type = 'premise'
QUALIFY 1 = row_number() OVER (
    PARTITION BY construction_object_id, stage ORDER BY c.created_at NULLS LAST, c.calc_id)
