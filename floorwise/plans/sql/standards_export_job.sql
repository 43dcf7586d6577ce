-- uses: floor_sums, volume_standards, listed_objects
SELECT sk_name, construction_object_id,
       (SELECT min(object_name) FROM listed_objects o
        WHERE o.construction_object_id = f.construction_object_id) AS object_name,
       section, floor_title, morphotype, floor_type, measure, total, standard,
       round(abs((total - standard) / nullif(standard, 0) * 100), 6) AS deviation_pct
FROM floor_sums f JOIN volume_standards USING (sk_name, morphotype, floor_type, measure)
