-- uses: placed_crm_lots, placed_model_lots
WITH sold AS (
    SELECT construction_object_id, lot_kind, place, crm_no AS number, coalesce(total_area, 0) AS area
    FROM placed_crm_lots
), modelled AS (
    SELECT construction_object_id, lot_kind, place, model_no AS number, coalesce(total_area, 0) AS area
    FROM placed_model_lots
), facts AS (
    SELECT 'sold' AS fact, * FROM sold
    UNION ALL BY NAME SELECT 'modelled' AS fact, * REPLACE (-area AS area) FROM modelled
    UNION ALL BY NAME SELECT 'same place' AS fact, * FROM (
        SELECT * EXCLUDE (number, area) FROM sold
        INTERSECT ALL SELECT * EXCLUDE (number, area) FROM modelled)
    UNION ALL BY NAME SELECT 'same number' AS fact, * FROM (
        SELECT * EXCLUDE (area) FROM sold INTERSECT ALL SELECT * EXCLUDE (area) FROM modelled)
    UNION ALL BY NAME SELECT 'same area' AS fact, * EXCLUDE (size) FROM (
        SELECT * EXCLUDE (number, area), round(area, 6) AS size FROM sold
        INTERSECT ALL SELECT * EXCLUDE (number, area), round(area, 6) FROM modelled)
)
SELECT construction_object_id, lot_kind,
       count(*) FILTER (fact = 'same place') AS matched,
       matched - count(*) FILTER (fact = 'same number') AS renumbered,
       matched - count(*) FILTER (fact = 'same area') AS resized,
       count(*) FILTER (fact = 'sold') - matched AS crm_only,
       count(*) FILTER (fact = 'modelled') - matched AS model_only,
       round(sum(area), 6) AS area_delta
FROM facts
GROUP BY construction_object_id, lot_kind
