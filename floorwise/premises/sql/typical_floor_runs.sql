-- uses: saleable_lots
WITH layouts AS (
    SELECT calc_id, section_int, floor, string_agg(rooms::VARCHAR, ',' ORDER BY rooms) AS layout
    FROM saleable_lots
    WHERE sale_group = 'Жилье' AND section_int IS NOT NULL AND floor IS NOT NULL AND rooms IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, NOT coalesce(lag(layout) OVER w = layout AND lag(floor) OVER w + 1 = floor, false) AS starts
    FROM layouts
    WINDOW w AS (PARTITION BY calc_id, section_int ORDER BY floor)
), runs AS (
    SELECT calc_id, section_int, min(floor) AS first_floor, max(floor) AS last_floor,
           count(*) AS floors, layout
    FROM (
        SELECT *, sum(starts::INT) OVER (PARTITION BY calc_id, section_int ORDER BY floor) AS run
        FROM marked
    )
    GROUP BY calc_id, section_int, run, layout
)
SELECT *, 1 = row_number() OVER (
    PARTITION BY calc_id, section_int ORDER BY floors DESC, first_floor) AS is_typical
FROM runs
