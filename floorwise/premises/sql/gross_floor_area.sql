-- uses: premise_parts
SELECT calc_id, section_no, floor, coalesce(sum(part_area), 0) AS gross_area
FROM premise_parts
WHERE destination = 'ГНС' AND section_no IS NOT NULL AND floor IS NOT NULL
GROUP BY ALL
