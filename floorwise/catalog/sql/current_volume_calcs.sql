-- uses: active_models
SELECT v.*, c.calc_id
FROM (
    SELECT model_name, construction_object_id, object_name, stage, model_id, model_version_id,
           version_index
    FROM active_models JOIN model_versions USING (model_id)
    WHERE model_type = 'volumes'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_name ORDER BY version_index DESC, model_version_id)
) v
JOIN calcs c ON c.model_version_id = v.model_version_id AND c.calc_type = 'volumes'
QUALIFY 1 = row_number() OVER (
    PARTITION BY model_name ORDER BY c.created_at DESC NULLS LAST, c.calc_id)
