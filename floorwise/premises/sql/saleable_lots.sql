-- uses: parts_for_sale
SELECT calc_id, sale_group, premise_no, count(*) AS part_count,
       coalesce(sum(part_area), 0) AS parts_area,
       min(COLUMNS('^(section_int|floor|flat_index|position|.*rooms|.*_area|has_.*)$'))
FROM parts_for_sale
WHERE premise_no IS NOT NULL
GROUP BY calc_id, sale_group, premise_no
