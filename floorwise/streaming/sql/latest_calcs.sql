SELECT model_version_id, calc_type, calc_id, created_at,
       count(*) OVER (PARTITION BY model_version_id, calc_type) AS calc_count
FROM calcs
WHERE model_version_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY model_version_id, calc_type ORDER BY created_at DESC NULLS LAST, calc_id)
