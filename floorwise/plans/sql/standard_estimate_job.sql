-- uses: volumes_extract_job, first_by_title, floor_directory
WITH sums AS (
    SELECT sk_name, construction_object_id, stage, section, floor_title, morphotype, floor_type,
           sum(coalesce(v.number, 0)) AS total
    FROM volumes_extract_job e
    LEFT JOIN first_by_title v
        ON v.calc_id = e.calc_id AND v.element_id = e.element_id AND v.title = 'Объем'
    WHERE morphotype <> 'Не заполнено' AND floor_type <> 'Не заполнено'
    GROUP BY ALL
), planned AS (
    SELECT *, count(*) OVER (PARTITION BY construction_object_id) AS planned_floors
    FROM (
        SELECT DISTINCT ON (construction_object_id, section, floor_title) * FROM floor_directory
        ORDER BY section_id, floor_id
    )
    WHERE section || floor_title || morphotype || floor_type IS NOT NULL
), estimates AS (
    SELECT construction_object_id, sk_name, planned_floors, count(*) AS covered_floors,
           sum(standard) AS estimate
    FROM planned
    JOIN (SELECT sk_name, morphotype, floor_type, avg(total) AS standard FROM sums GROUP BY ALL)
        USING (morphotype, floor_type)
    GROUP BY ALL
)
SELECT *, modelled / nullif(estimate, 0) AS ratio
FROM estimates
LEFT JOIN (
    SELECT construction_object_id, sk_name, sum(total) / count(DISTINCT stage) AS modelled
    FROM sums GROUP BY ALL
) USING (construction_object_id, sk_name)
