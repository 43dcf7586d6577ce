-- uses: placed_crm_lots, placed_model_lots
SELECT coalesce(c.construction_object_id, m.construction_object_id) AS construction_object_id,
       coalesce(c.lot_kind, m.lot_kind) AS lot_kind,
       coalesce(c.section_int, m.section_int) AS section_int,
       coalesce(c.floor_no, m.floor_no) AS floor_no,
       coalesce(c.flat_index, m.flat_index) AS flat_index,
       CASE WHEN code IS NULL THEN 'model_only'
            WHEN model_no IS NULL THEN 'crm_only'
            ELSE 'matched' END AS status,
       crm_no, model_no, coalesce(c.total_area, 0) AS crm_area,
       coalesce(m.total_area, 0) AS model_area, round(crm_area - model_area, 6) AS area_delta
FROM placed_crm_lots c FULL JOIN placed_model_lots m USING (place)
