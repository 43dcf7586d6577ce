-- uses: parts_for_sale, delivered_retail_parts
SELECT *, CASE WHEN highest_floor < 0 THEN 'basement'
               WHEN lowest_floor >= 2 THEN 'upper'
               WHEN lowest_floor >= 0 AND highest_floor <= 1 THEN 'ground'
               WHEN basement_share > 0.3 THEN 'large_basement_part'
               WHEN upper_share > 0.5 THEN 'large_upper_part'
               ELSE if(lowest_floor < 0, 'small_basement_part', 'small_upper_part') END AS level_class
FROM (
    SELECT calc_id, premise_no, min(floor) AS lowest_floor, max(floor) AS highest_floor,
           coalesce(sum(part_area), 0) AS area,
           round(coalesce(sum(part_area) FILTER (floor < 0), 0) / nullif(area, 0), 6) AS basement_share,
           round(coalesce(sum(part_area) FILTER (floor >= 2), 0) / nullif(area, 0), 6) AS upper_share
    FROM (
        SELECT calc_id, premise_no, floor, part_area FROM parts_for_sale WHERE sale_group = 'Ритейл'
        UNION ALL
        SELECT calc_id, premise_no, floor, part_area FROM delivered_retail_parts
        WHERE destination = 'Ритейл' AND sale_type IS DISTINCT FROM 'МОП'
    )
    WHERE premise_no IS NOT NULL AND floor IS NOT NULL
    GROUP BY calc_id, premise_no
)
