-- uses: placed_crm_lots, placed_model_lots
SELECT c.construction_object_id, code, crm_no, model_no, c.lot_kind,
       round(coalesce(c.total_area, 0) - coalesce(m.total_area, 0), 6) AS total_delta,
       round(coalesce(c.area_no_balcony, 0) - coalesce(m.area_no_balcony, 0), 6) AS no_balcony_delta,
       round(coalesce(c.balcony_area, 0) - coalesce(m.balcony_area, 0), 6) AS balcony_delta,
       round(coalesce(c.loggia_area, 0) - coalesce(m.loggia_area, 0), 6) AS loggia_delta,
       round(coalesce(c.terrace_area, 0) - coalesce(m.terrace_area, 0), 6) AS terrace_delta
FROM placed_crm_lots c JOIN placed_model_lots m USING (place)
