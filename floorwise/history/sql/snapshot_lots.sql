-- uses: version_snapshots, saleable_lots
SELECT model_id, seq, version_index, sale_group, premise_no, parts_area, full_area,
       round(parts_area, 6) AS area
FROM version_snapshots JOIN saleable_lots USING (calc_id)
WHERE model_type = 'premise'
