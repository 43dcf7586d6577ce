-- uses: flat_parts
SELECT calc_id, name, coalesce(sum(part_area), 0) AS area
FROM flat_parts
WHERE name IN ('Балкон', 'Лоджия', 'Лоджия (холодная)', 'Терраса', 'Терраса на земле')
GROUP BY ALL
