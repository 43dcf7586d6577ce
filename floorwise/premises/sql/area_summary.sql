-- uses: sale_groups, saleable_lots
SELECT calc_id, sale_group, g.parts_area,
       coalesce(sum(full_area), 0) AS full_area,
       coalesce(sum(common_area), 0) AS common_area,
       coalesce(sum(non_summer_area), 0) AS non_summer_area,
       coalesce(sum(summer_area), 0) AS summer_area,
       coalesce(sum(living_area), 0) AS living_area
FROM sale_groups g LEFT JOIN saleable_lots USING (calc_id, sale_group)
GROUP BY ALL
