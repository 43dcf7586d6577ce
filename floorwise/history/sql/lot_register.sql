-- uses: version_snapshots, snapshot_lots
SELECT model_id, sale_group, premise_no,
       first(version_index ORDER BY seq) AS first_version,
       last(version_index ORDER BY seq) AS last_version,
       last(parts_area ORDER BY seq) AS parts_area,
       last(full_area ORDER BY seq) AS full_area,
       max(seq) < max(last_seq) AS is_removed
FROM snapshot_lots
JOIN (SELECT model_id, max(seq) AS last_seq FROM version_snapshots GROUP BY ALL) USING (model_id)
GROUP BY ALL
