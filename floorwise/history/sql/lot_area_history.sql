-- uses: version_snapshots, snapshot_lots
WITH marked AS (
    SELECT *, NOT coalesce(lag(area) OVER w = area AND lag(seq) OVER w + 1 = seq, false) AS starts
    FROM snapshot_lots
    WINDOW w AS (PARTITION BY model_id, sale_group, premise_no ORDER BY seq)
), periods AS (
    SELECT model_id, sale_group, premise_no, min(seq) AS first_seq, max(seq) AS last_seq, area
    FROM (
        SELECT *, sum(starts::INT) OVER (
            PARTITION BY model_id, sale_group, premise_no ORDER BY seq) AS period
        FROM marked
    )
    GROUP BY model_id, sale_group, premise_no, period, area
)
SELECT p.*, opening.created_at AS valid_from, closing.created_at AS valid_to
FROM periods p
JOIN version_snapshots opening ON opening.model_id = p.model_id AND opening.seq = p.first_seq
LEFT JOIN version_snapshots closing ON closing.model_id = p.model_id AND closing.seq = p.last_seq + 1
