-- uses: sale_groups, saleable_lots
SELECT calc_id, sale_group, count(premise_no) AS lots, g.parts_area AS area_by_part,
       coalesce(sum(full_area), 0) AS area_by_premise
FROM sale_groups g LEFT JOIN saleable_lots USING (calc_id, sale_group)
GROUP BY ALL
