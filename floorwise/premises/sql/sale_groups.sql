-- uses: parts_for_sale
SELECT calc_id, sale_group, coalesce(sum(part_area), 0) AS parts_area
FROM (
    SELECT calc_id, unnest(['Жилье', 'Ритейл', 'Кладовки', 'Паркинг']) AS sale_group
    FROM (SELECT DISTINCT calc_id FROM premise_values)
)
LEFT JOIN parts_for_sale USING (calc_id, sale_group)
GROUP BY ALL
