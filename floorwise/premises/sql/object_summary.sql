-- uses: parts_for_sale
WITH lines AS (
    SELECT calc_id, unnest([1, 2, 3, 4, 5, 6]) AS line_no,
           unnest(['Flats with summer rooms', 'of which balconies and loggias', 'of which terraces',
                   'Retail units', 'Parking spaces', 'Storage rooms']) AS label,
           unnest(['Жилье', 'Жилье', 'Жилье', 'Ритейл', 'Паркинг', 'Кладовки']) AS sale_group
    FROM (SELECT DISTINCT calc_id FROM premise_values)
)
SELECT calc_id, line_no, label,
       coalesce(sum(part_area) FILTER (CASE line_no
           WHEN 2 THEN name IN ('Балкон', 'Лоджия', 'Лоджия (холодная)')
           WHEN 3 THEN name IN ('Терраса', 'Терраса на земле')
           ELSE true END), 0) AS area,
       coalesce(sum(part_area) FILTER (
           (line_no = 4 AND premise_no LIKE '_%-%') OR (line_no > 4 AND floor <= -1)
       ), 0) AS below_ground_area,
       count(DISTINCT premise_no) FILTER (line_no NOT IN (2, 3)) AS lots
FROM lines LEFT JOIN parts_for_sale USING (calc_id, sale_group)
GROUP BY calc_id, line_no, label
