-- uses: placed_crm_lots, placed_model_lots, current_premise_calcs, version_snapshots, parts_for_sale
WITH past AS (
    SELECT model_id, version_index, room_no,
           CASE WHEN room_kind = 'Машино-место' THEN part_area ELSE full_area END AS area
    FROM parts_for_sale JOIN version_snapshots USING (calc_id)
    WHERE model_type = 'premise'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY calc_id, room_no ORDER BY full_area DESC NULLS LAST, element_id)
), own_lots AS (
    SELECT c.construction_object_id, crm_no, model_no, coalesce(c.total_area, 0) AS crm_area,
           coalesce(m.total_area, 0) AS model_area
    FROM (SELECT *, row_number() OVER () AS sale FROM placed_crm_lots) c
    JOIN placed_model_lots m USING (place)
    QUALIFY 1 = row_number() OVER (PARTITION BY sale ORDER BY
        crm_no IS DISTINCT FROM model_no, abs(crm_area - model_area), model_area DESC, model_no)
)
SELECT construction_object_id, crm_no, model_no, crm_area, model_area, c.version_index,
       (SELECT max(past.version_index) FROM past
        WHERE past.model_id = c.model_id AND past.room_no = r.model_no
          AND past.version_index < c.version_index
          AND round(past.area, 6) = round(r.crm_area, 6)) AS matching_version
FROM own_lots r JOIN current_premise_calcs c USING (construction_object_id)
WHERE round(crm_area - model_area, 6) <> 0 AND stage = 'Стадия П'
