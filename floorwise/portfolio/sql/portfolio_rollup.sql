-- uses: current_premise_calcs, saleable_lots
SELECT stage, (grouping(release_name) + grouping(sale_group))::INT AS rollup_level, release_name,
       sale_group, count(DISTINCT construction_object_id) AS objects, count(*) AS lots,
       sum(parts_area) AS area, avg(parts_area) AS mean_lot_area
FROM (
    SELECT *, coalesce((
        SELECT min(d.title) FROM object_meta m JOIN dict_entries d ON d.entry_id = m.release_id
        WHERE m.construction_object_id = c.construction_object_id), 'Не заполнено') AS release_name
    FROM current_premise_calcs c
)
JOIN saleable_lots USING (calc_id)
GROUP BY stage, ROLLUP (release_name, sale_group)
