-- uses: current_premise_calcs, object_summary, cost_calculator, sfa_gfa, area_summary, area_mismatch, flat_type_matrix, gross_floor_area, window_orientation, common_room_register, technical_room_register
WITH report_rows AS (
    SELECT calc_id, 'object_summary' AS report FROM object_summary
    UNION ALL SELECT calc_id, 'cost_calculator' FROM cost_calculator
    UNION ALL SELECT calc_id, 'sfa_gfa' FROM sfa_gfa
    UNION ALL SELECT calc_id, 'area_summary' FROM area_summary
    UNION ALL SELECT calc_id, 'area_mismatch' FROM area_mismatch
    UNION ALL SELECT calc_id, 'flat_type_matrix' FROM flat_type_matrix
    UNION ALL SELECT calc_id, 'gross_floor_area' FROM gross_floor_area
    UNION ALL SELECT calc_id, 'window_orientation' FROM window_orientation
    UNION ALL SELECT calc_id, 'common_room_register' FROM common_room_register
    UNION ALL SELECT calc_id, 'technical_room_register' FROM technical_room_register
)
SELECT c.construction_object_id, c.stage, c.calc_id, c.report, count(r.calc_id) AS row_count
FROM (
    SELECT *, unnest(['object_summary', 'cost_calculator', 'sfa_gfa', 'area_summary',
                      'area_mismatch', 'flat_type_matrix', 'gross_floor_area', 'window_orientation',
                      'common_room_register', 'technical_room_register']) AS report
    FROM current_premise_calcs
) c
LEFT JOIN report_rows r ON r.calc_id = c.calc_id AND r.report = c.report
GROUP BY ALL
