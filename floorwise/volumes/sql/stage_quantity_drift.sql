-- uses: volumes_extract_job
SELECT construction_object_id, sk_name,
       count(*) FILTER (stage = 'Стадия П') AS design_elements,
       count(*) FILTER (stage = 'Стадия РД') AS working_elements,
       coalesce(sum(volume) FILTER (stage = 'Стадия П'), 0) AS design_volume,
       coalesce(sum(volume) FILTER (stage = 'Стадия РД'), 0) AS working_volume,
       round((working_volume - design_volume) / nullif(design_volume, 0) * 100, 6) AS change_pct
FROM volumes_extract_job
WHERE stage IN ('Стадия П', 'Стадия РД') AND construction_object_id IN (
    SELECT construction_object_id FROM volumes_extract_job WHERE stage = 'Стадия П'
    INTERSECT
    SELECT construction_object_id FROM volumes_extract_job WHERE stage = 'Стадия РД')
GROUP BY construction_object_id, sk_name
