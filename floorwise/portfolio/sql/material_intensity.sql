-- uses: volumes_extract_job, current_premise_calcs, saleable_totals, gross_floor_area
SELECT construction_object_id, stage, material, volume, saleable_area, gross_area,
       volume / nullif(saleable_area, 0) AS volume_per_saleable,
       volume / nullif(gross_area, 0) AS volume_per_gross
FROM (
    SELECT construction_object_id, stage, material, sum(volume) AS volume
    FROM volumes_extract_job GROUP BY ALL
)
LEFT JOIN current_premise_calcs USING (construction_object_id, stage)
LEFT JOIN (SELECT calc_id, sum(area_by_part) AS saleable_area FROM saleable_totals GROUP BY ALL)
    USING (calc_id)
LEFT JOIN (SELECT calc_id, sum(gross_area) AS gross_area FROM gross_floor_area GROUP BY ALL)
    USING (calc_id)
