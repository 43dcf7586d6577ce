-- uses: flat_windows
SELECT calc_id, room_no_from AS room_no,
       string_agg(side, ',' ORDER BY side) AS sides,
       string_agg(DISTINCT side, ',' ORDER BY side) AS unique_sides,
       count(DISTINCT side)::INT AS side_count
FROM (SELECT *, unnest(string_split(orientation, ',')) AS side FROM flat_windows)
WHERE room_no_from IS NOT NULL
GROUP BY ALL
