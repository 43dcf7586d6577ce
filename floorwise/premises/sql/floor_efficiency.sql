-- uses: gross_floor_area, parts_for_sale
SELECT *, saleable_area / nullif(gross_area, 0) AS efficiency,
       sum(saleable_area) OVER w / nullif(sum(gross_area) OVER w, 0) AS section_efficiency
FROM (
    SELECT calc_id, section_no, floor, gross_area, coalesce(sum(part_area), 0) AS saleable_area
    FROM gross_floor_area LEFT JOIN parts_for_sale USING (calc_id, section_no, floor)
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY calc_id, section_no)
