WITH usable AS (
    SELECT * FROM calcs
    WHERE (calc_type = 'premise' AND calc_id IN (SELECT calc_id FROM premise_values))
       OR (calc_type = 'volumes' AND calc_id IN (SELECT calc_id FROM volume_values))
), chosen AS (
    SELECT v.model_id, m.model_type, v.model_version_id, v.version_index, v.created_at, c.calc_id
    FROM bim_models m
    JOIN model_versions v ON v.model_id = m.model_id
    JOIN usable c ON c.model_version_id = v.model_version_id AND c.calc_type = m.model_type
    QUALIFY 1 = row_number() OVER (
        PARTITION BY v.model_version_id
        ORDER BY epoch_us(c.created_at) * if(m.model_type = 'premise', 1, -1) NULLS LAST, c.calc_id)
)
SELECT model_id,
       row_number() OVER (PARTITION BY model_id ORDER BY version_index, model_version_id)::INT AS seq,
       * EXCLUDE (model_id)
FROM chosen
