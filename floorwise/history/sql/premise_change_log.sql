-- uses: version_snapshots, premise_parts, read_premise_values
WITH sides AS (
    SELECT step.model_id, step.seq, s.seq = step.seq AS is_new, room_no, part_no, title, value_id,
           param_value
    FROM version_snapshots step
    JOIN version_snapshots s ON s.model_id = step.model_id AND s.seq IN (step.seq, step.seq - 1)
    JOIN premise_parts p ON p.calc_id = s.calc_id
    JOIN read_premise_values v ON v.calc_id = p.calc_id AND v.element_id = p.element_id
    WHERE step.model_type = 'premise' AND step.seq > 1 AND room_no IS NOT NULL
      AND title IS NOT NULL AND param_value IS NOT NULL
), cells AS (
    SELECT model_id, seq, room_no, part_no, title,
           arg_min(param_value, value_id) FILTER (NOT is_new) AS old_value,
           arg_min(param_value, value_id) FILTER (is_new) AS new_value
    FROM sides GROUP BY ALL
), judged AS (
    SELECT *, count(old_value) OVER room > 0 AS existed, count(new_value) OVER room > 0 AS remains
    FROM cells WINDOW room AS (PARTITION BY model_id, seq, room_no, part_no)
)
SELECT model_id, seq, room_no, part_no, title,
       CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared'
            ELSE 'changed' END AS change,
       old_value, new_value
FROM judged WHERE existed AND remains AND old_value IS DISTINCT FROM new_value
UNION ALL
SELECT DISTINCT model_id, seq, room_no, part_no, NULL, if(existed, 'room_removed', 'room_added'),
       NULL, NULL
FROM judged WHERE existed <> remains
