-- uses: version_snapshots, snapshot_lots
SELECT model_id, seq, version_index, sale_group, premise_no,
       CASE WHEN old_area IS NULL THEN 'added'
            WHEN new_area IS NULL THEN 'removed'
            ELSE 'resized' END AS change,
       old_area, new_area
FROM (SELECT model_id, seq, sale_group, premise_no, area AS new_area FROM snapshot_lots)
FULL JOIN (
    SELECT model_id, seq + 1 AS seq, sale_group, premise_no, area AS old_area FROM snapshot_lots
) USING (model_id, seq, sale_group, premise_no)
JOIN version_snapshots USING (model_id, seq)
WHERE seq > 1 AND old_area IS DISTINCT FROM new_area
