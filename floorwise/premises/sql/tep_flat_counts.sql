-- uses: sections_in_use, flat_parts
WITH rules(measure_no, types, room_counts) AS (
    VALUES (5, NULL, NULL),
           (6, ['С', '1С', '1К', '1Д', 'СП', 'СД'], [0, 1]),
           (7, ['1С', '1К', '1Д'], NULL), (8, ['С'], NULL), (9, ['СП'], [1]), (10, ['СД'], [1]),
           (11, ['2С', '2К', '2Д', 'СП', 'СД'], [2]),
           (12, ['2С', '2К', '2Д'], NULL), (13, ['СД'], [2]), (14, ['СП'], [2]),
           (15, ['3С', '3К', '3Д', 'СП', 'СД'], [3]),
           (16, ['3С', '3К', '3Д'], NULL), (17, ['СД'], [3]), (18, ['СП'], [3]),
           (19, ['4С', '4К', '4Д', 'СП', 'СД'], [4]),
           (20, ['4С', '4К', '4Д'], NULL), (21, ['СД'], [4]), (22, ['СП'], [4])
)
SELECT calc_id, section_no, measure_no,
       nullif(count(DISTINCT premise_no) FILTER (
           (types IS NULL OR list_contains(types, flat_type))
           AND (room_counts IS NULL OR list_contains(room_counts, rooms))), 0)::DOUBLE AS amount
FROM (SELECT *, unnest(range(5, 23))::INT AS measure_no FROM sections_in_use)
JOIN rules USING (measure_no)
LEFT JOIN flat_parts USING (calc_id, section_no)
GROUP BY calc_id, section_no, measure_no
