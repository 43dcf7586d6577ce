-- uses: premise_parts, flat_parts
WITH storeys AS (
    SELECT calc_id, section_no,
           sum(coalesce(part_area, 0)) FILTER (destination = 'ГНС' AND floor = 1) AS footprint,
           max(floor) AS highest,
           nullif(count(DISTINCT floor), 0) AS floors,
           nullif(count(DISTINCT floor) FILTER (floor < 0), 0) AS basements
    FROM premise_parts WHERE section_no IS NOT NULL GROUP BY ALL
), flats AS (
    SELECT calc_id, section_no,
           sum(coalesce(living_area, 0)) FILTER (part_no LIKE '%.1') AS living,
           sum(coalesce(non_summer_area, 0)) FILTER (part_no LIKE '%.1') AS non_summer,
           sum(coalesce(common_area, 0)) FILTER (part_no LIKE '%.1') AS weighted,
           sum(coalesce(part_area, 0)) AS in_full
    FROM flat_parts WHERE premise_no IS NOT NULL GROUP BY ALL
)
SELECT calc_id, section_no, unnest([1, 2, 3, 4, 23, 24, 25, 26]) AS measure_no,
       unnest([footprint, highest, floors, basements, living, non_summer, weighted, in_full]) AS amount
FROM storeys LEFT JOIN flats USING (calc_id, section_no)
