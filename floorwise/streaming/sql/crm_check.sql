-- uses: placed_crm_lots, placed_model_lots
SELECT *, CASE WHEN matches = 0 THEN 'not_in_model'
               WHEN area_gap = 0 THEN 'ok'
               ELSE 'area_differs' END AS verdict
FROM (
    SELECT construction_object_id, row_no, code, crm_no,
           (SELECT count(*) FROM placed_model_lots m WHERE m.place = c.place) AS matches,
           (SELECT round(min(abs(coalesce(c.total_area, 0) - coalesce(m.total_area, 0))), 6)
            FROM placed_model_lots m WHERE m.place = c.place) AS area_gap
    FROM (SELECT DISTINCT * FROM placed_crm_lots) c
)
