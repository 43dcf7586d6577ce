-- uses: parts_for_sale
SELECT calc_id, sale_group, premise_no, min(full_area) AS stated_area,
       coalesce(sum(part_area), 0) AS parts_area
FROM parts_for_sale
WHERE premise_no IS NOT NULL
GROUP BY calc_id, sale_group, premise_no
HAVING stated_area IS NULL
    OR round_even((stated_area::DECIMAL(28, 9) * 100)::DOUBLE, 0)
    <> round_even((coalesce(sum(part_area::DECIMAL(28, 9)), 0) * 100)::DOUBLE, 0)
