-- uses: version_snapshots, volume_elements
WITH totals AS (
    SELECT model_id, seq, sk_name, count(*) AS elements, coalesce(sum(volume), 0) AS volume
    FROM version_snapshots JOIN volume_elements USING (calc_id)
    WHERE model_type = 'volumes' AND sk_name IS NOT NULL
    GROUP BY ALL
)
SELECT model_id, seq, version_index, sk_name, coalesce(t.elements, 0) AS elements,
       coalesce(t.volume, 0) AS volume,
       CASE WHEN seq > 1 THEN round(coalesce(t.volume, 0) - coalesce(earlier, 0), 6) END
           AS volume_change
FROM totals t
FULL JOIN (SELECT model_id, seq + 1 AS seq, sk_name, volume AS earlier FROM totals)
    USING (model_id, seq, sk_name)
JOIN version_snapshots USING (model_id, seq)
